"""Register an existing warehouse in the session catalog so it can be queried with SQL."""

from journeylens.jobs.gold import publish_view
from journeylens.jobs.steps import run_concurrently
from journeylens.plans.views import VIEWS
from journeylens.rules import Period
from journeylens.sources.tables import Warehouse


def publish_warehouse(warehouse: Warehouse, period: Period) -> None:
    """Register every stored table as ``<layer>.<table>`` and create the mart views for ``period``."""
    for layer in (
        warehouse.bronze,
        warehouse.silver,
        warehouse.gold,
        warehouse.reports,
    ):
        run_concurrently(layer.spark, layer.publish, layer.table_names())
    for view in VIEWS:
        if warehouse.gold.table(view.mart).exists():
            publish_view(warehouse.gold, view, period)
