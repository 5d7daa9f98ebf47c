"""Run the nightly job, a streaming job or any ready-made query from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from journeylens.jobs.bronze import bootstrap_raw_tables, ingest_with_inferred_schema
from journeylens.jobs.catalog import publish_warehouse
from journeylens.jobs.changes import diff_snapshots
from journeylens.jobs.daily import STAGES, run_nightly
from journeylens.jobs.steps import SUCCESS, StageFailedError
from journeylens.jobs.validation import validate_lines
from journeylens.queries import discover_queries
from journeylens.rules import DEFAULT_RULES, Period, Rules
from journeylens.session import build_session
from journeylens.sources.feeds import FEEDS
from journeylens.sources.landing import capture_lines
from journeylens.sources.tables import LAYER_NAMES, MissingTablesError, Table, Warehouse
from journeylens.streaming import jobs as stream_jobs
from journeylens.streaming.inbox import END_OF_TIME, Inbox
from journeylens.streaming.runner import StreamJob

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
STREAM_JOBS = {
    "dedup": stream_jobs.dedup_job,
    "leakage": stream_jobs.leakage_job,
    "kpi-alerts": stream_jobs.kpi_alerts_job,
    "breakdown-alerts": stream_jobs.breakdown_alerts_job,
    "repeat-episodes": stream_jobs.repeat_episodes_job,
    "top-opportunities": stream_jobs.top_opportunities_job,
    "leakage-cost": stream_jobs.leakage_cost_job,
    "journey-monitor": stream_jobs.journey_monitor_job,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("journeylens").setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(options.master), options)
    except (FileNotFoundError, MissingTablesError, StageFailedError) as exc:
        print(f"journeylens: {exc}", file=sys.stderr)
        return 1


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(
        cost_per_call=options.cost_per_call,
        cost_per_minute=options.cost_per_minute,
        cost_per_digital_interaction=options.cost_per_digital_interaction,
        leakage_window=timedelta(hours=options.leakage_hours),
        repeat_window=timedelta(days=options.repeat_days),
        attribution=options.attribution,
    )


def _build_period(options: argparse.Namespace) -> Period:
    return Period(options.as_of, options.lookback_days)


def _filter_supported_kwargs(func: Callable, **kwargs: object) -> dict[str, object]:
    """Return the non-None keyword arguments that ``func`` accepts."""
    parameters = inspect.signature(func).parameters
    return {
        name: value
        for name, value in kwargs.items()
        if name in parameters and value is not None
    }


def _cmd_nightly(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse.at(spark, options.warehouse, options.layers)
    if options.history:
        bootstrap_raw_tables(warehouse.bronze, options.history)
    report_df = run_nightly(
        warehouse,
        options.landing,
        _build_period(options),
        _build_rules(options),
        options.stages,
        options.skip_loaded,
    )
    report_df.show(100, truncate=False)
    return 0 if report_df.filter(report_df.status != SUCCESS).isEmpty() else 1


def _cmd_load(spark: SparkSession, options: argparse.Namespace) -> int:
    bronze = Warehouse.at(spark, options.warehouse, options.layers).bronze
    ingest_with_inferred_schema(bronze, options.name, options.path).printSchema()
    return 0


def _cmd_validate(spark: SparkSession, options: argparse.Namespace) -> int:
    violations_df = validate_lines(
        capture_lines(spark, options.landing), options.output_dir
    )
    violations_df.groupBy("feed", "violation", "column_name").count().orderBy(
        "feed"
    ).show(1000, truncate=False)
    return 0 if violations_df.isEmpty() else 1


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)
    return 0


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = discover_queries()[options.name]
    extra_kwargs = {"output_dir": options.output_dir, "member_id": options.member}
    kwargs = _filter_supported_kwargs(
        query,
        rules=_build_rules(options),
        period=_build_period(options),
        **extra_kwargs,
    )
    return _output_result(query(spark, options.data_dir, **kwargs), options)


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    publish_warehouse(
        Warehouse.at(spark, options.warehouse, options.layers), _build_period(options)
    )
    return _output_result(spark.sql(options.statement), options)


def _cmd_changes(spark: SparkSession, options: argparse.Namespace) -> int:
    tables = (Table(spark, path) for path in (options.old, options.new))
    old_df, new_df = (
        table.read() if table.exists() else spark.read.parquet(table.path)
        for table in tables
    )
    return _output_result(diff_snapshots(old_df, new_df, options.keys), options)


def _run_stream(job: StreamJob, trigger_interval: str | None) -> int:
    if trigger_interval:
        job.start(processingTime=trigger_interval).awaitTermination()
    else:
        job.catch_up()
    return 0


def _cmd_ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    job = stream_jobs.ingest_job(
        spark, options.landing, FEEDS_BY_NAME[options.feed], options.folder
    )
    return _run_stream(job, options.every)


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    job_factory = STREAM_JOBS[options.name]
    inbox = Inbox(
        spark, options.inbox, options.max_batch_mb and options.max_batch_mb * 2**20
    )
    kwargs = _filter_supported_kwargs(
        job_factory,
        rules=_build_rules(options),
        shared_accounts=options.shared_accounts,
    )
    job = job_factory(inbox, options.folder, **kwargs)
    if options.complete_until:
        for feed in inbox.feeds():
            inbox.heartbeat(feed, options.complete_until)
    return _run_stream(job, options.every)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_period_options(option: Callable) -> None:
    option(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    option("--lookback-days", type=int, default=Period.lookback_days)


def _add_rule_options(option: Callable) -> None:
    rules = DEFAULT_RULES
    option("--cost-per-call", type=float, default=rules.cost_per_call)
    option("--cost-per-minute", type=float, default=rules.cost_per_minute)
    option(
        "--cost-per-digital-interaction",
        type=float,
        default=rules.cost_per_digital_interaction,
    )
    option(
        "--leakage-hours", type=float, default=rules.leakage_window / timedelta(hours=1)
    )
    option("--repeat-days", type=float, default=rules.repeat_window.days)
    option("--attribution", choices=["all", "latest"], default=rules.attribution)


def _add_warehouse_options(option: Callable) -> None:
    option("--warehouse", required=True, help="folder of the stored tables")
    option(
        "--layers",
        nargs=4,
        default=LAYER_NAMES,
        metavar=tuple(map(str.upper, LAYER_NAMES)),
    )


def _add_result_options(option: Callable) -> None:
    option("--save", help="new folder to write the result to, as Parquet")
    option(
        "--show", type=int, default=50, help="rows to print if the result is not saved"
    )


def _add_stream_options(option: Callable) -> None:
    option("--folder", required=True, help="folder for the job's checkpoint and tables")
    option(
        "--every",
        help="keep running with this trigger interval, like '1 minute'; default: catch up",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="journeylens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made queries")

    def add_command(
        name: str, handler: Callable, help_text: str, *option_groups: Callable
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit has not chosen one"
        )
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser.add_argument

    analytics_options = (_add_period_options, _add_rule_options)
    option = add_command(
        "nightly",
        _cmd_nightly,
        "load new files and rebuild all tables",
        _add_warehouse_options,
        *analytics_options,
    )
    option("--landing", required=True, help="folder with the new CSV files")
    option(
        "--history",
        help="folder of <feed>_raw.parquet tables that a new warehouse starts from",
    )
    option("--stages", nargs="+", choices=list(STAGES), default=list(STAGES))
    option(
        "--skip-loaded",
        action="store_true",
        help="leave out files that were loaded before",
    )

    option = add_command(
        "query",
        _cmd_query,
        "run a ready-made query",
        _add_result_options,
        *analytics_options,
    )
    option("name", choices=sorted(discover_queries()), metavar="name")
    option("data_dir", help="folder with the input tables")
    option("--output-dir", help="folder for the tables that the query stores")
    option("--member", help="the member whose journey is played back")

    option = add_command(
        "sql",
        _cmd_sql,
        "run SQL on the stored tables",
        _add_warehouse_options,
        _add_period_options,
        _add_result_options,
    )
    option("statement")

    option = add_command(
        "changes",
        _cmd_changes,
        "list the changes that turn one table into another",
        _add_result_options,
    )
    option("old", help="a stored table or a Parquet folder, such as a reader's copy")
    option("new", help="a stored table or a Parquet folder")
    option(
        "--keys",
        nargs="+",
        default=(),
        help="columns that identify a row, so that updates are recognised",
    )

    option = add_command(
        "load",
        _cmd_load,
        "append CSV files of a new feed, with inferred types",
        _add_warehouse_options,
    )
    option("name", help="the feed's name")
    option("path", help="a file, folder or glob")

    option = add_command(
        "validate",
        _cmd_validate,
        "check waiting CSV files and quarantine their bad lines",
    )
    option("--landing", required=True, help="folder with the CSV files")
    option(
        "--output-dir",
        required=True,
        help="folder for the accepted rows and the quarantine",
    )

    option = add_command(
        "ingest",
        _cmd_ingest,
        "load a feed's CSV files as they land, each exactly once",
        _add_stream_options,
    )
    option("feed", choices=list(FEEDS_BY_NAME))
    option("--landing", required=True, help="watched folder of CSV files")

    option = add_command(
        "stream",
        _cmd_stream,
        "run a live monitor",
        _add_stream_options,
        _add_rule_options,
    )
    option("name", choices=list(STREAM_JOBS))
    option(
        "--inbox",
        required=True,
        help="watched folder with one subfolder of Parquet files per feed",
    )
    option(
        "--shared-accounts",
        nargs="+",
        help="very busy member ids, whose leakage is spread over more tasks",
    )
    option(
        "--max-batch-mb",
        type=int,
        help="take a backlog in batches of at most this much per feed",
    )
    option(
        "--complete-until",
        type=_parse_timestamp,
        help="declare that all loads up to this time have landed",
    )
    close_kwargs = {
        "action": "store_const",
        "const": END_OF_TIME,
        "dest": "complete_until",
    }
    option(
        "--close",
        **close_kwargs,
        help="declare that the feeds have ended for good, and write all waiting results",
    )
    return parser
