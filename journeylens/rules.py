"""Business assumptions and reporting periods."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rules:
    """The costs, windows and thresholds that the analytics depend on.

    ``attribution`` controls how a call that follows several failed online attempts is counted: once per
    failure (``"all"``), which weights the call by its number of failures, or once for the last failure
    (``"latest"``), which preserves actual call volumes.

    The volume trend compares the last ``trend_recent_days`` dates with the ``trend_prior_days`` before
    them. The default recent period is the latest date plus a week, so flat traffic shows as +14%; set
    both to 7 to compare periods of equal length.
    """

    cost_per_call: float = 12.50
    cost_per_minute: float = 0.75
    cost_per_digital_interaction: float = 0.25
    leakage_window: timedelta = timedelta(hours=24)
    repeat_window: timedelta = timedelta(days=7)
    long_call_minutes: float = 20
    negative_sentiment_below: float = -0.5
    attribution: Literal["all", "latest"] = "all"
    trend_recent_days: int = 8
    trend_prior_days: int = 7

    def __post_init__(self) -> None:
        if self.attribution not in ("all", "latest"):
            raise ValueError(
                f"attribution must be 'all' or 'latest', not {self.attribution!r}"
            )
        if min(self.leakage_window, self.repeat_window) <= timedelta(0):
            raise ValueError("the leakage and repeat windows must be positive")


@dataclass(frozen=True)
class Period:
    """A reporting period that starts ``lookback_days`` before ``as_of`` and has no upper bound."""

    as_of: date
    lookback_days: int = 30

    @property
    def since(self) -> date:
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def start(self) -> datetime:
        """Midnight UTC of the first date."""
        return datetime.combine(self.since, time.min, UTC)

    @property
    def past_week(self) -> "Period":
        return replace(self, lookback_days=7)

    def covers(self, date_column: str) -> Column:
        """Return a predicate for rows in the period. Uses a plain comparison to allow predicate pushdown."""
        return F.col(date_column) >= F.lit(self.since)

    def covers_instant(self, timestamp_column: str) -> Column:
        """Return a predicate for rows whose timestamp falls on a UTC date in the period."""
        return F.col(timestamp_column) >= F.lit(self.start)


DEFAULT_RULES = Rules()

# Default reporting periods for the built-in queries: as of the end of the loaded history, and as of
# the last day of the pending deliveries.
YEAR_END = Period(as_of=date(2024, 12, 31))
LAST_DELIVERY = Period(as_of=date(2025, 1, 3))
