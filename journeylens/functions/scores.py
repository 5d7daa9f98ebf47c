"""Survey scores and their valid ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive (min, max) range for each survey score.
SCORE_RANGES = {"nps_score": (0, 10), "csat_score": (1, 5), "effort_score": (1, 7)}
MAX_DETRACTOR_SCORE = 6


def valid_score(column: str) -> Column:
    """Return the survey score, or null if it is out of range."""
    return F.when(F.col(column).between(*SCORE_RANGES[column]), F.col(column))


def is_detractor() -> Column:
    """Return whether the member is an NPS detractor, or null if the NPS score is missing or invalid."""
    return valid_score("nps_score") <= MAX_DETRACTOR_SCORE
