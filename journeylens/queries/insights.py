"""Analytical queries on call drivers and opportunities to reduce call volume."""

from pyspark.sql import DataFrame, SparkSession

from journeylens.plans import (
    call_causes,
    cross_channel,
    journeys,
    leakage,
    repeats,
    savings,
    self_service,
    silver,
    trends,
)
from journeylens.plans.records import LAST_ANALYSED_COLUMN, Records
from journeylens.queries.marts import top_opportunities
from journeylens.rules import DEFAULT_RULES, YEAR_END, Period, Rules
from journeylens.sources.feeds import (
    CALLS,
    CLAIMS,
    DIGITAL,
    ENROLLMENT,
    PHARMACY,
    SURVEYS,
    read_input,
)
from journeylens.sources.tables import output_table


def detect_repeat_calls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect repeat calls: calls from the same member on the same topic within the repeat window."""
    return repeats.detect_repeat_calls(
        Records.in_folder(spark, data_dir, rules).calls(), rules
    )


def reopened_calls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of calls marked resolved that are followed by a repeat call, per topic."""
    return repeats.reopened_calls(
        Records.in_folder(spark, data_dir, rules).calls(), rules
    )


def repeat_pockets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find repeat-call hotspots by topic, plan and segment."""
    records = Records.in_folder(spark, data_dir, rules)
    return repeats.repeat_hotspots(records.with_member_group(records.calls()))


def issue_chains(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each call with its issue chain and the chain's total cost."""
    records = Records.in_folder(spark, data_dir, rules)
    return repeats.issue_chains(records.calls(), records.attempts(), rules)


def leakage_last_touch(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per call, attributed to the latest preceding failed digital attempt."""
    records = Records.in_folder(spark, data_dir, rules)
    call_columns = (
        "call_id",
        "member_id",
        "call_date",
        "call_timestamp",
        "call_topic",
        "estimated_call_cost",
    )
    attributed_df = leakage.attribute_last_touch(
        records.calls().select(*call_columns), records.attempts(), rules
    )
    return attributed_df.select(
        *attributed_df.drop("estimated_call_cost").columns, "estimated_call_cost"
    )


def leakage_same_intent(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise leaked calls whose intent matches the failed journey, per topic."""
    records = Records.in_folder(spark, data_dir, rules)
    return self_service.leakage_same_intent(records.calls(), records.attempts(), rules)


def leakage_breakdown(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate leaked calls and their cost by topic, plan, tenure and segment, with all subtotals."""
    records = Records.in_folder(spark, data_dir, rules)
    return self_service.leakage_breakdown(records.flagged_calls(), records.members())


def self_service_containment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the failure-to-call rate for each digital journey."""
    records = Records.in_folder(spark, data_dir, rules)
    return self_service.self_service_containment(
        records.attempts(), records.call_times(), rules
    )


def failure_reason_costs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each digital journey's failure reasons by the cost of subsequent calls."""
    records = Records.in_folder(spark, data_dir, rules)
    return self_service.failure_reason_costs(
        records.attempts(through="failure_reason"), records.calls(), rules
    )


def journey_outages(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect outage days for each digital journey and compute the cost of subsequent calls."""
    records = Records.in_folder(spark, data_dir, rules)
    return trends.journey_outages(records.attempts(), records.calls(), rules)


def time_to_call(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the time from digital failure to call, per journey."""
    return self_service.time_to_call(leakage_last_touch(spark, data_dir, rules))


def call_load_by_hour(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate agent handle time by weekday and hour, including the portion that follows digital failures."""
    return self_service.call_load_by_hour(
        Records.in_folder(spark, data_dir, rules).flagged_calls()
    )


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise channel-to-channel transitions after positive and negative experiences."""
    return cross_channel.channel_transitions(
        Records.in_folder(spark, data_dir).event_log(calls_once=True)
    )


def end_to_end_journeys(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build member journeys across portal and phone, each with its entry point, outcome and cost."""
    records = Records.in_folder(spark, data_dir, rules)
    return journeys.end_to_end_journeys(records.attempts(), records.calls(), rules)


def outreach_triggers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the negative experiences that trigger outreach, with a one-week cooldown per member."""
    records = Records.in_folder(spark, data_dir)
    table = output_table(spark, output_dir, "outreach_triggers")
    table.replace(
        journeys.outreach_triggers(
            records.event_log(calls_once=True), records.members()
        )
    )
    return table.read()


def experience_by_demographics(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate member experience metrics for all five channels by age group and state, with subtotals."""
    records = Records.in_folder(spark, data_dir, rules)
    other_channels = {
        feed: records.current(feed, LAST_ANALYSED_COLUMN[feed])
        for feed in (CLAIMS, PHARMACY, SURVEYS)
    }
    channels = {
        CALLS: records.flagged_calls(),
        DIGITAL: records.attempts(),
        **other_channels,
    }
    return cross_channel.experience_by_demographics(records.members(), channels)


def loyalty_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate survey scores by the channel where the member had a negative experience in the preceding week."""
    records = Records.in_folder(spark, data_dir)
    events_df = records.event_log([DIGITAL, CALLS, CLAIMS, PHARMACY], calls_once=True)
    return cross_channel.loyalty_by_experience(
        records.current(SURVEYS, through="effort_score"), events_df
    )


def new_member_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find digital journeys where new members have a higher failure rate than tenured members."""
    records = Records.in_folder(spark, data_dir)
    return self_service.new_member_failures(records.attempts(), records.members())


def insight_briefing(
    spark: SparkSession,
    data_dir: str,
    period: Period = YEAR_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Generate text summaries of week-over-week increases in digital failures and the added call cost."""
    records = Records.in_folder(spark, data_dir, rules).recent(
        Period(period.as_of, lookback_days=14)
    )
    return self_service.insight_briefing(
        records.attempts(), records.calls(), records.members(), period, rules
    )


def denial_then_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the call rate following denied claims and prescriptions."""
    records = Records.in_folder(spark, data_dir)
    return call_causes.denial_then_call(
        records.event_log([CLAIMS, PHARMACY]), records.call_times()
    )


def plan_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare call volume and sentiment before and after a plan change, by change reason."""
    records = Records.in_folder(spark, data_dir)
    return call_causes.plan_change_impact(
        silver.clean_enrollment(records.raw(ENROLLMENT)), records.calls()
    )


def premium_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare call volume and sentiment before and after an enrollment, by size of premium change."""
    records = Records.in_folder(spark, data_dir)
    return call_causes.premium_change_impact(
        records.current(ENROLLMENT, through="premium_amount"), records.calls()
    )


def copay_change_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure whether members call more after a copay increase, and the cost of those calls, per drug."""
    records = Records.in_folder(spark, data_dir, rules)
    return call_causes.copay_change_impact(
        records.current(PHARMACY, through="denied_flag"), records.calls()
    )


def experience_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate transfers and unresolved calls with repeat calls and negative sentiment, per topic."""
    return call_causes.experience_correlations(
        Records.in_folder(spark, data_dir).calls()
    )


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the call rate per experiment arm, with lift and significance against control."""
    calls_df = Records.in_folder(spark, data_dir).call_times()
    return call_causes.experiment_readout(
        read_input(spark, data_dir, "experiment_assignments"), calls_df
    )


def savings_scenarios(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the savings from reducing avoidable and repeat calls by 5% or 10%."""
    return savings.savings_scenarios(
        Records.in_folder(spark, data_dir, rules).flagged_calls(), rules
    )


def next_best_actions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the playbook actions for each savings opportunity, in priority order."""
    playbook_df = read_input(spark, data_dir, "action_playbook")
    return savings.next_best_actions(
        top_opportunities(spark, data_dir, rules), playbook_df
    )


def metric_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily anomalies in topic volume, call sentiment or survey effort against the preceding week."""
    records = Records.in_folder(spark, data_dir)
    return trends.metric_spikes(
        records.calls(), records.current(SURVEYS, through="effort_score")
    )


def approx_rolling_callers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct callers per topic over a rolling 30-day window."""
    sketch_table = output_table(spark, output_dir, "daily_caller_sketches")
    calls_df = Records.in_folder(spark, data_dir).current(CALLS, through="call_topic")
    sketch_table.replace(trends.daily_caller_sketches(calls_df))
    return trends.rolling_callers(sketch_table.read())


def approx_handle_time_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and upper quantiles of handle time per month and topic."""
    calls_df = Records.in_folder(spark, data_dir).current(
        CALLS, through="handle_time_minutes"
    )
    return trends.handle_time_quantiles(calls_df, rules)
