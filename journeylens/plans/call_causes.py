"""Call driver analysis: denials, plan, premium and copay changes, call handling and service experiments."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.bands import PREMIUM_CHANGE_BANDS
from journeylens.functions.numbers import (
    is_true,
    pct,
    round_stable,
    sum_or_zero,
    two_proportion_z,
)
from journeylens.functions.time import SECONDS_PER_HOUR, seconds_between
from journeylens.operators.intervals import count_events_in_range, asof_join
from journeylens.operators.ordering import Ordering
from journeylens.operators.versions import latest_per_key
from journeylens.plans.leakage import calls_after_spec
from journeylens.plans.silver import is_negative_call

CONTROL_ARM = "control"
Z_AT_95_PERCENT = 1.96

_ENROLLMENT_ORDERING = Ordering(
    ["member_id"], ["enrollment_date", "enrollment_id"], row_id="enrollment_id"
)


def denial_then_call(
    events: DataFrame, calls: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count denials followed by a call and average the hours to the first call, per claim type or drug."""
    denials = events.filter(
        F.col("event_type").isin("claim", "pharmacy") & F.col("is_negative_event")
    )
    hours_to_call = (
        seconds_between("event_timestamp", "nearest.call_timestamp") / SECONDS_PER_HOUR
    )
    return (
        asof_join(
            denials, calls, calls_after_spec("source_id", "event_timestamp", within)
        )
        .groupBy("event_type", "event_subtype")
        .agg(
            F.count("*").alias("denials"),
            F.count("nearest").alias("denials_then_call"),
            F.sum("nearby").alias("call_pairs"),
            F.avg(hours_to_call).alias("avg_hours_to_first_call"),
        )
    )


def _compare_calls_before_after(
    changes: DataFrame, group_col: str, calls: DataFrame, days: int
) -> DataFrame:
    """Compare call volume and sentiment in the ``days`` before and after enrollment changes, per ``group_col``.

    Changes and calls are pre-aggregated per member and day, so window partition size is bounded by the date range.
    """
    dated_changes = changes.select(
        "member_id",
        F.col("enrollment_date").alias("day"),
        group_col,
        F.lit(1).alias("changes"),
    )
    dated_calls = calls.select(
        "member_id",
        F.col("call_date").alias("day"),
        F.lit(1).alias("calls"),
        is_negative_call().cast("int").alias("negative"),
    )
    daily_totals = (
        dated_changes.unionByName(dated_calls, allowMissingColumns=True)
        .dropna(subset=["member_id", "day"])
        .groupBy("member_id", "day", group_col)
        .agg(*[F.sum(name).alias(name) for name in ("changes", "calls", "negative")])
    )
    member_window = Window.partitionBy("member_id").orderBy(F.unix_date("day"))
    period_windows = {
        "before": member_window.rangeBetween(-days, -1),
        "after": member_window.rangeBetween(0, days - 1),
    }
    period_sums = {
        f"{measure}_{period}": F.sum(measure).over(window) * F.col("changes")
        for period, window in period_windows.items()
        for measure in ("calls", "negative")
    }
    totals = (
        daily_totals.withColumns(period_sums)
        .filter(F.isnotnull("changes"))
        .groupBy(group_col)
        .agg(*[sum_or_zero(name).alias(name) for name in ("changes", *period_sums)])
    )
    return totals.select(
        group_col,
        "changes",
        "calls_before",
        "calls_after",
        pct("negative_before", "calls_before").alias("negative_pct_before"),
        pct("negative_after", "calls_after").alias("negative_pct_after"),
        pct(F.col("calls_after") - F.col("calls_before"), "calls_before").alias(
            "call_change_pct"
        ),
    )


def plan_change_impact(
    enrollment: DataFrame, calls: DataFrame, days: int = 30
) -> DataFrame:
    """Compare call volume and sentiment in the ``days`` before and after a plan change, per change reason."""
    impact = _compare_calls_before_after(
        enrollment.filter("is_plan_change"), "change_reason", calls, days
    )
    return impact.withColumnRenamed("changes", "plan_changes")


def premium_change_impact(
    enrollment: DataFrame, calls: DataFrame, days: int = 30
) -> DataFrame:
    """Compare call volume and sentiment in the ``days`` before and after an enrollment, per premium change band.

    The change is measured against the monthly premium of the member's previous enrollment.
    """
    valid_enrollments = enrollment.dropna(
        subset=["member_id", "enrollment_date", "premium_amount"]
    )
    renewals = _ENROLLMENT_ORDERING.scan(
        valid_enrollments, previous=["premium_amount"]
    ).dropna(subset="previous_premium_amount")
    change_band = PREMIUM_CHANGE_BANDS.of(
        "round(premium_amount - previous_premium_amount, 2)"
    )
    return _compare_calls_before_after(
        renewals.withColumn("premium_move", change_band), "premium_move", calls, days
    )


def copay_change_impact(fills: DataFrame, calls: DataFrame, days: int = 7) -> DataFrame:
    """Summarize calls within ``days`` after a refill, per drug and copay direction (``up``, ``down`` or ``same``).

    ``call_lift`` is the share of refills followed by a call, relative to the drug's refills with an unchanged copay.
    A call that follows several refills in the same group is counted once. Fills and calls are reduced to daily
    grain, so the data collected per member is bounded by the date range.
    """
    member_drug_keys = ["member_id", "drug_name"]
    is_paid = (F.abs("copay_amount") < math.inf) & ~is_true(F.col("denied_flag"))
    paid_fills = fills.dropna(subset=[*member_drug_keys, "fill_date"]).filter(is_paid)
    daily_fills = latest_per_key(
        paid_fills, [*member_drug_keys, "fill_date"], ["rx_id"]
    )
    direction_window = Window.partitionBy(*member_drug_keys, "direction").orderBy(
        "fill_date"
    )
    copay_change = F.col("copay_amount") - F.lag("copay_amount").over(
        Window.partitionBy(*member_drug_keys).orderBy("fill_date")
    )
    direction = (
        F.when(F.col("change") > 0, "up")
        .when(F.col("change") < 0, "down")
        .otherwise("same")
    )
    refills = (
        daily_fills.withColumn("change", copay_change)
        .dropna(subset="change")
        .withColumn("direction", direction)
        .withColumn("next_alike", F.lead("fill_date").over(direction_window))
    )
    call_days = (
        calls.dropna(subset=["member_id", "call_date"])
        .groupBy("member_id", "call_date")
        .agg(
            F.count("*").alias("calls"),
            sum_or_zero("estimated_call_cost").alias("cost"),
        )
        .groupBy("member_id")
        .agg(F.collect_list(F.struct("call_date", "calls", "cost")).alias("call_days"))
    )
    call_days_in_range = F.filter(
        "call_days",
        lambda day: F.datediff(day["call_date"], "fill_date").between(0, days),
    )
    attributed_call_days = F.filter(
        "soon_after", lambda day: ~is_true(day["call_date"] >= F.col("next_alike"))
    )

    def sum_attributed(measure: str, data_type: str) -> Column:
        return sum_or_zero(
            F.aggregate(
                attributed_call_days,
                F.lit(0).cast(data_type),
                lambda acc, day: acc + day[measure],
            )
        )

    refills_with_call = F.count_if(F.array_size("soon_after") > 0)
    impact = (
        refills.join(call_days, "member_id", "left")
        .withColumn("soon_after", call_days_in_range)
        .groupBy("drug_name", "direction")
        .agg(
            F.count("*").alias("refills"),
            F.avg("change").alias("avg_copay_change"),
            refills_with_call.alias("refills_then_call"),
            pct(refills_with_call, F.count("*")).alias("call_pct"),
            sum_attributed("calls", "long").alias("calls_after"),
            sum_attributed("cost", "double").alias("call_cost"),
        )
    )
    baseline_call_pct = F.max(
        F.when(F.col("direction") == "same", F.col("call_pct"))
    ).over(Window.partitionBy("drug_name"))
    lift = F.try_divide("call_pct", baseline_call_pct).alias("call_lift")
    return impact.select(
        *impact.drop("calls_after", "call_cost").columns,
        lift,
        "calls_after",
        "call_cost",
    )


def _boolean_correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two boolean columns from exact counts, or null if either is constant."""
    n, x_count, y_count, xy_count = (
        F.count_if(flag).cast("double") for flag in (F.lit(True), x, y, x & y)
    )
    denominator = F.sqrt(x_count * (n - x_count) * y_count * (n - y_count))
    return round_stable(F.try_divide(n * xy_count - x_count * y_count, denominator))


def experience_correlations(calls: DataFrame) -> DataFrame:
    """Correlate transfers and unresolved calls with repeat calls and negative sentiment, per topic."""
    causes = {"transfer": F.col("transferred"), "unresolved": ~F.col("resolved")}
    effects = {"repeat": F.col("is_repeat_call"), "negative": is_negative_call()}
    correlations = [
        _boolean_correlation(causes[cause], effects[effect]).alias(
            f"{cause}_{effect}_corr"
        )
        for cause in causes
        for effect in effects
    ]
    valid_calls = calls.dropna(
        subset=["transferred", "resolved", "is_repeat_call", "sentiment_clean"]
    )
    return valid_calls.groupBy("call_topic").agg(
        F.count("*").alias("call_count"), *correlations
    )


def compare_arms(participants: DataFrame, outcome: Column) -> DataFrame:
    """Compute the rate of a boolean ``outcome`` per experiment arm, with a two-proportion z-test against control."""
    arms = participants.groupBy("experiment", "arm").agg(
        F.count("*").alias("participants"), F.count_if(outcome).alias("hits")
    )
    is_control = F.col("arm") == CONTROL_ARM

    def get_control_value(column: str) -> Column:
        value = F.max(F.when(is_control, F.col(column))).over(
            Window.partitionBy("experiment")
        )
        return F.when(~is_control, value)

    size, hits = F.col("participants"), F.col("hits")
    control_size = get_control_value("participants")
    control_hits = get_control_value("hits")
    rate = hits / size
    control_rate = control_hits / control_size
    arm_stats = arms.withColumns(
        {
            "rate": rate,
            "lift_pct": 100 * (F.try_divide(rate, control_rate) - 1),
            "z_score": two_proportion_z(hits, size, control_hits, control_size),
        }
    )
    return arm_stats.withColumn("is_significant", F.abs("z_score") > Z_AT_95_PERCENT)


def experiment_readout(
    assignments: DataFrame, calls: DataFrame, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute the share of members who called after their first assignment, per experiment arm."""
    assignment_window = Window.partitionBy("experiment", "member_id").orderBy(
        "assigned_at", "assignment_id"
    )
    first_assignments = (
        assignments.dropna(subset=["member_id", "arm"])
        .withColumn("nth", F.row_number().over(assignment_window))
        .filter(F.col("nth") == 1)
    )
    call_counts = count_events_in_range(
        first_assignments, calls, calls_after_spec("member_id", "assigned_at", within)
    )
    return compare_arms(call_counts, F.col("nearby") > 0).withColumnsRenamed(
        {"participants": "member_count", "hits": "callers", "rate": "call_rate"}
    )
