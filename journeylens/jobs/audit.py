"""Audit a stored run by reconciling its marts against the silver tables."""

from pyspark.sql import DataFrame

from journeylens.jobs.gold import INPUT_FEEDS, MARTS
from journeylens.jobs.steps import StepOutcome, run_steps
from journeylens.plans import audit, quality
from journeylens.rules import DEFAULT_RULES, Rules
from journeylens.sources.feeds import CALLS, Feed
from journeylens.sources.tables import MissingTablesError, Warehouse

FINDINGS_TABLE = "stored_run_audit"
RECONCILIATION_TABLE = "layer_reconciliation"


class StaleMartsError(RuntimeError):
    """Raised when one or more marts are out of sync with the silver tables."""


def audit_run(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the five marts with the silver tables by date and write the findings to the reports layer.

    No other table is modified. If any tables are missing, fails fast with an error listing all of them.
    """
    return _write_report(
        warehouse,
        FINDINGS_TABLE,
        audit.audit_marts(*_read_run_tables(warehouse), rules),
    )


def check_run(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> list[StepOutcome]:
    """Write the reconciliation totals and audit findings. The audit step fails if any mart is stale."""
    silver_dfs, mart_dfs = _read_run_tables(warehouse)

    def reconcile() -> dict[str, int]:
        return {
            "row_count": _write_report(
                warehouse,
                RECONCILIATION_TABLE,
                quality.reconcile_layers(silver_dfs[CALLS], mart_dfs),
            ).count()
        }

    def check_stale_marts() -> dict[str, int]:
        status_counts = (
            audit_run(warehouse, rules).groupBy("mart", "status").count().collect()
        )
        if stale_marts := sorted(
            {row.mart for row in status_counts if row.status != audit.OK}
        ):
            raise StaleMartsError(
                f"stale marts: {', '.join(stale_marts)}; see {warehouse.reports.name}.{FINDINGS_TABLE}"
            )
        return {"row_count": sum(row["count"] for row in status_counts)}

    return run_steps(
        warehouse.reports.spark,
        {RECONCILIATION_TABLE: reconcile, FINDINGS_TABLE: check_stale_marts},
    )


def _read_run_tables(
    warehouse: Warehouse,
) -> tuple[dict[Feed, DataFrame], dict[str, DataFrame]]:
    silver, gold = warehouse.silver, warehouse.gold
    if missing := silver.missing(
        feed.clean_table for feed in INPUT_FEEDS
    ) + gold.missing(MARTS):
        raise MissingTablesError(missing)
    silver_dfs = {feed: silver.table(feed.clean_table).read() for feed in INPUT_FEEDS}
    return silver_dfs, {name: gold.table(name).read() for name in MARTS}


def _write_report(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    table = warehouse.reports.table(name)
    table.replace(df)
    warehouse.reports.publish(name)
    return table.read()
