"""Time series analysis: anomaly detection, rolling distinct callers and handle time quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.numbers import (
    is_true,
    pct,
    round_stable,
    sum_or_zero,
    two_proportion_z,
)
from journeylens.functions.time import SECONDS_PER_DAY, year_month
from journeylens.plans.leakage import union_attributed_calls
from journeylens.plans.silver import is_negative_call
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.frames import materialize

MIN_BASELINE_POINTS = 3
MIN_BASELINE_STDDEV = 1e-6

OUTAGE_FACTOR = 1.5
OUTAGE_Z_SCORE = 5

# Hourly alerts require all three: a minimum bad event count, a percentage point rise over baseline, and a z-score.
SURGE_EVENTS = 5
SURGE_POINTS = 20
SURGE_Z_SCORE = 4

# 2**14 registers give distinct counts a standard error of 0.8%, using at most 16 kB per HLL sketch.
SKETCH_PRECISION = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def detect_anomalies(
    series: DataFrame, keys: Sequence[str], days: int = 7, z_threshold: float = 2
) -> DataFrame:
    """Return daily data points whose absolute z-score against the preceding ``days`` exceeds ``z_threshold``."""
    baseline_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(-days, -1)
    )
    mean = F.avg("metric_value").over(baseline_window)
    stddev = F.stddev_samp("metric_value").over(baseline_window)
    has_valid_baseline = (F.count("*").over(baseline_window) >= MIN_BASELINE_POINTS) & (
        stddev > MIN_BASELINE_STDDEV
    )
    scored = series.select(
        *keys,
        "metric_date",
        "metric_value",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        F.when(
            has_valid_baseline, F.try_divide(F.col("metric_value") - mean, stddev)
        ).alias("z_score"),
    )
    direction = F.when(F.col("z_score") > 0, "up").otherwise("down")
    return scored.filter(round_stable(F.abs("z_score")) > z_threshold).withColumn(
        "direction", direction
    )


def _topic_volumes(daily_topics: DataFrame) -> DataFrame:
    """Return zero-filled call counts per topic for every date with any call.

    The collected set and map each hold at most one entry per date.
    """
    call_dates = daily_topics.agg(F.collect_set("metric_date")).scalar()
    calls_by_date = F.map_from_entries(F.collect_list(F.struct("metric_date", "calls")))
    topics = (
        daily_topics.dropna(subset=["call_topic"])
        .groupBy("call_topic")
        .agg(calls_by_date.alias("calls"))
    )
    return (
        topics.withColumn("open_days", call_dates)
        .withColumn("metric_date", F.explode("open_days"))
        .select(
            F.lit("topic_calls").alias("metric"),
            "call_topic",
            "metric_date",
            F.coalesce(F.try_element_at("calls", "metric_date"), F.lit(0.0)).alias(
                "metric_value"
            ),
        )
    )


def metric_spikes(
    calls: DataFrame, surveys: DataFrame, days: int = 7, z_threshold: float = 2
) -> DataFrame:
    """Detect daily anomalies in call volume per topic, negative sentiment rate and survey effort score."""
    daily_topics = materialize(
        calls.dropna(subset=["call_date"])
        .groupBy(F.col("call_date").alias("metric_date"), "call_topic")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_negative_call()).alias("negative"),
        ),
        "topic-days",
    )
    sentiment = daily_topics.groupBy("metric_date").agg(
        F.lit("negative_pct").alias("metric"),
        pct(F.sum("negative"), F.sum("calls")).alias("metric_value"),
    )
    effort = (
        surveys.dropna(subset=["survey_date", "effort_score"])
        .groupBy(F.col("survey_date").alias("metric_date"))
        .agg(
            F.lit("effort_score").alias("metric"),
            F.avg("effort_score").alias("metric_value"),
        )
    )
    series = _topic_volumes(daily_topics).unionByName(
        sentiment.unionByName(effort), allowMissingColumns=True
    )
    return detect_anomalies(series, ["metric", "call_topic"], days, z_threshold)


def journey_outages(
    digital: DataFrame, calls: DataFrame, rules: Rules = DEFAULT_RULES, days: int = 14
) -> DataFrame:
    """Detect daily failure rate spikes per journey against the preceding ``days``, with their attributed calls.

    The rate must reach ``OUTAGE_FACTOR`` times the baseline, to exclude drift in high-volume journeys,
    and pass a two-proportion z-test, to exclude noise in low-volume ones.
    """
    group_keys = ["interaction_type", "interaction_date"]
    daily_totals = (
        union_attributed_calls(digital, calls, group_keys, rules)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count_if(F.isnull("is_call")).alias("attempts"),
            F.count_if("is_failure").alias("failures"),
            F.count_if("is_call").alias("leaked_calls"),
            sum_or_zero("estimated_call_cost").alias("call_cost"),
        )
    )
    baseline_window = (
        Window.partitionBy("interaction_type")
        .orderBy(F.unix_date("interaction_date"))
        .rangeBetween(-days, -1)
    )
    current = F.col("failures"), F.col("attempts")
    baseline = F.sum("failures").over(baseline_window), F.sum("attempts").over(
        baseline_window
    )
    scored = daily_totals.withColumns(
        {
            "failure_pct": pct(*current),
            "usual_failure_pct": pct(*baseline),
            "z_score": two_proportion_z(*current, *baseline),
        }
    )
    meets_outage_factor = (
        round_stable(F.col("failure_pct") - OUTAGE_FACTOR * F.col("usual_failure_pct"))
        >= 0
    )
    return scored.filter(
        meets_outage_factor & (round_stable("z_score") > OUTAGE_Z_SCORE)
    )


def grade_hourly_signals(hourly_counts: DataFrame) -> DataFrame:
    """Flag surges in the hourly bad event rate per signal and subject against a trailing 7-day baseline."""
    signal_window = Window.partitionBy("signal", "subject").orderBy(
        F.unix_seconds("window_start")
    )
    baseline_window = signal_window.rangeBetween(-7 * SECONDS_PER_DAY, -1)
    current = F.col("bad_events"), F.col("event_count")
    baseline = [
        F.coalesce(F.sum(count).over(baseline_window), F.lit(0)) for count in current
    ]
    is_surge = (
        (F.col("bad_events") >= SURGE_EVENTS)
        & (round_stable(pct(*current) - pct(*baseline)) > SURGE_POINTS)
        & (round_stable(two_proportion_z(*current, *baseline)) > SURGE_Z_SCORE)
    )
    return hourly_counts.withColumns(
        {
            "bad_pct": pct(*current),
            "baseline_events": baseline[1],
            "baseline_pct": pct(*baseline),
            "is_alert": is_true(is_surge),
        }
    )


def daily_caller_sketches(calls: DataFrame) -> DataFrame:
    """Compute the call count and a mergeable HLL sketch of member IDs per date and topic."""
    return (
        calls.dropna(subset=["call_date"])
        .groupBy("call_date", "call_topic")
        .agg(
            F.count("*").alias("calls"),
            F.hll_sketch_agg("member_id", SKETCH_PRECISION).alias("callers"),
        )
    )


def rolling_callers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Compute exact call counts and approximate distinct callers per topic over a rolling window of ``days``."""
    rolling_window = (
        Window.partitionBy("call_topic")
        .orderBy(F.unix_date("call_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "call_date",
        "call_topic",
        F.sum("calls").over(rolling_window).alias(f"calls_{days}d"),
        F.hll_sketch_estimate(F.hll_union_agg("callers").over(rolling_window)).alias(
            f"approx_members_{days}d"
        ),
    )


def handle_time_quantiles(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute approximate p50, p90 and p99 handle times per month and topic."""
    minutes = F.col("handle_time_minutes")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        minutes, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        calls.filter(minutes.isNotNull())
        .groupBy(year_month("call_date").alias("year_month"), "call_topic")
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(minutes > rules.long_call_minutes).alias("long_calls"),
            *[
                quantiles[index].alias(f"p{p}_minutes")
                for index, p in enumerate(percentiles)
            ],
        )
    )
