"""Threshold bands for bucketing numeric values into categories or alert statuses."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from journeylens.functions.numbers import STABLE_DECIMALS


@dataclass(frozen=True)
class Bands:
    """Thresholds evaluated in order with the SQL operator ``comparison``; the first match determines the label."""

    comparison: str
    steps: Mapping[float, str]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        return [*self.steps.values(), self.otherwise]

    def of(self, expr: str, null_label: str | None = None) -> Column:
        """Map the SQL expression ``expr`` to its band label. Nulls get ``null_label`` if set, else the last label."""
        cases = [
            f"WHEN {expr} {self.comparison} {threshold} THEN {label!r}"
            for threshold, label in self.steps.items()
        ]
        if null_label is not None:
            cases.append(f"WHEN {expr} IS NULL THEN {null_label!r}")
        return F.expr(f"CASE {' '.join(cases)} ELSE {self.otherwise!r} END")


# Reporting categories for the silver tables.
TENURE_BANDS = Bands(
    "<",
    {6: "0-6 months", 12: "6-12 months", 24: "1-2 years", 36: "2-3 years"},
    "3+ years",
)
AGE_BANDS = Bands("<", {65: "Under 65", 75: "65-74", 85: "75-84"}, "85+")
CLAIM_AMOUNT_BANDS = Bands(
    "<",
    {100: "Low (<$100)", 1000: "Medium ($100-$1K)", 10000: "High ($1K-$10K)"},
    "Very High (>$10K)",
)
SESSION_LENGTH_BANDS = Bands(
    "<",
    {60: "Quick (<1 min)", 300: "Normal (1-5 min)", 600: "Long (5-10 min)"},
    "Very Long (>10 min)",
)
HANDLE_TIME_BANDS = Bands(
    "<",
    {5: "Quick (<5 min)", 10: "Normal (5-10 min)", 20: "Long (10-20 min)"},
    "Very Long (>20 min)",
)
NPS_BANDS = Bands(">=", {9: "Promoter", 7: "Passive"}, "Detractor")
CSAT_BANDS = Bands(">=", {4: "Satisfied", 3: "Neutral"}, "Dissatisfied")
EFFORT_BANDS = Bands("<=", {2: "Low Effort", 4: "Medium Effort"}, "High Effort")
COPAY_BANDS = Bands(
    "<",
    {10: "Low (<$10)", 25: "Medium ($10-$25)", 50: "High ($25-$50)"},
    "Very High (>$50)",
)
DAYS_SUPPLY_BANDS = Bands("=", {30: "30-day", 60: "60-day", 90: "90-day"}, "Other")
ZERO_PREMIUM_LABEL = "Zero Premium"
PAID_PREMIUM_BANDS = Bands(
    "<", {100: "Low (<$100)", 200: "Medium ($100-$200)"}, "High (>$200)"
)
PREMIUM_CHANGE_BANDS = Bands(
    ">", {50: "Up over $50", 0: "Up to $50 more", -0.01: "Unchanged"}, "Down"
)

# Alert and watch thresholds for the daily KPIs.
STATUS_THRESHOLDS = {
    "repeat_call_pct": Bands(">", {25: "ALERT", 20: "WATCH"}, "GOOD"),
    "negative_emotion_pct": Bands(">", {35: "ALERT", 25: "WATCH"}, "GOOD"),
    "digital_success_rate": Bands("<", {70: "ALERT", 80: "WATCH"}, "GOOD"),
    "avg_handle_time": Bands(">", {15: "ALERT", 12: "WATCH"}, "GOOD"),
    "digital_leakage_rate": Bands(">", {45: "ALERT", 35: "WATCH"}, "GOOD"),
    "cost_trend_pct": Bands(">", {10: "ALERT"}, "GOOD"),
}


def status(metric: str) -> Column:
    """Classify the KPI column ``metric`` as ALERT, WATCH or GOOD, preserving nulls."""
    return F.when(
        F.isnotnull(metric),
        STATUS_THRESHOLDS[metric].of(f"round({metric}, {STABLE_DECIMALS})"),
    )
