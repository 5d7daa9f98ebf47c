"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Rules and cutoffs are selected on one fold of the labels. The remaining labels form a holdout on which each stratum
runs exact binomial tests on increasingly strict settings, from rejecting nothing to the proposed cutoffs, and stops
at the first failure. Fixed-sequence testing needs no correction within a stratum, and the significance level is
split equally across strata (Bonferroni). See Angelopoulos et al., "Learn then Test" (2021).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.llm.labels import Fold
from journeylens.llm.tasks import Columns, map_groups, to_numpy_array
from journeylens.llm.text_stats import COUNT_DESCRIPTIONS, text_counts
from journeylens.operators.joins import broadcast_if_small
from journeylens.sources.frames import materialize

# (numerator, denominator) count columns. A rule rejects a document if this ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "n_words"),
    "echoes": ("n_echoes", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
POOLED_STRATUM = "(pooled)"

_CUTOFF_GRID_SIZE = 200
_RELAXATION_STEPS = 32
_CALIBRATION_SCHEMA = "stratum string, relaxation double, holdout_size long, holdout_errors long, rejection_bound double"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter with a per-stratum bound on the false rejection rate.

    With probability ``confidence``, no stratum loses more than ``max_false_rejection`` of its good documents.
    The guarantee applies to documents that pass the fixed base rules: at least ``min_words`` words, with at most
    ``max_repeat_percent`` of them in repeated passages. It assumes the labelled documents are a random sample.
    Strata with fewer than ``min_holdout`` good holdout documents, and the null stratum, share one guarantee as
    ``POOLED_STRATUM``. If the labels cannot support a cutoff, only the base rules apply.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_holdout: int = 100
    min_words: int = 20
    max_repeat_percent: int = 30
    proposal_fold: Fold = Fold(4, 0)

    def judge(self, docs: DataFrame, labels: DataFrame, stratum: Column) -> DataFrame:
        """Calibrate the rules on ``labels`` and apply them to each row of ``docs``.

        ``labels`` has one ``label`` per ``doc_id``, where 1 means good. The result has ``doc_id``, the
        ``COUNT_DESCRIPTIONS`` columns, ``base_failed``, ``kept``, ``broken_rules``, ``stratum`` and the stratum's
        ``rejection_bound``.

        Null or empty text has no words and fails the base rules. A ratio equal to its cutoff passes. Duplicate rows
        are counted and evaluated separately, rows with a null ID are unlabelled, other columns are ignored, and
        empty input returns an empty result.
        """
        counts = text_counts(docs.sparkSession, "text").alias("counts")
        counts_df = docs.select(
            "doc_id", stratum.cast("string").alias("stratum"), counts
        )
        exceeds_repeat_limit = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        stats_df = materialize(
            counts_df.select("doc_id", "stratum", "counts.*"), "text-counts"
        ).withColumn(
            "base_failed", (F.col("n_words") < self.min_words) | exceeds_repeat_limit
        )
        labelled_df = stats_df.join(labels.select("doc_id", "label"), "doc_id")
        labelled_df = materialize(
            labelled_df.filter((F.col("label") == 0) | ~F.col("base_failed")),
            "labelled",
        )
        cutoffs = propose_cutoffs(labelled_df.filter(self.proposal_fold.holds()))
        calibration_df = self.certify(
            labelled_df.filter(~self.proposal_fold.holds() & (F.col("label") == 1)),
            cutoffs,
        )

        pooled_row = calibration_df.filter(F.col("stratum") == POOLED_STRATUM).first()
        joined_df = stats_df.join(
            broadcast_if_small(calibration_df), "stratum", "left"
        ).withColumns(
            {
                "stratum": F.when(F.isnull("relaxation"), POOLED_STRATUM).otherwise(
                    F.col("stratum")
                ),
                "relaxation": F.coalesce(
                    "relaxation", F.lit(pooled_row.relaxation if pooled_row else 1.0)
                ),
                "rejection_bound": F.coalesce(
                    "rejection_bound",
                    F.lit(pooled_row.rejection_bound if pooled_row else 0.0),
                ),
            }
        )
        violations = [
            F.when(_required_relaxation(rule, cutoff) > F.col("relaxation"), rule)
            for rule, cutoff in cutoffs.items()
        ]
        broken_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        passes_rules = (~F.col("base_failed") & (F.size(broken_rules) == 0)).alias(
            "kept"
        )
        result_columns = [
            "base_failed",
            passes_rules,
            broken_rules.alias("broken_rules"),
            "stratum",
            "rejection_bound",
        ]
        return joined_df.select("doc_id", *COUNT_DESCRIPTIONS, *result_columns)

    def certify(self, holdout_df: DataFrame, cutoffs: Mapping[str, float]) -> DataFrame:
        """Return the smallest ``relaxation`` of ``cutoffs`` that passes the binomial test in each stratum.

        ``holdout_df`` contains the good holdout documents. A relaxation of 0 leaves the cutoffs unchanged, and 1
        raises them to a ratio of 100%.
        """
        max_relaxation = F.greatest(
            F.lit(0.0),
            F.lit(0.0),
            *[_required_relaxation(rule, cutoff) for rule, cutoff in cutoffs.items()],
        )
        step_counts_df = holdout_df.groupBy(
            "stratum", F.ceil(max_relaxation * _RELAXATION_STEPS).alias("passes_from")
        ).count()
        meets_min_holdout = (
            F.sum("count").over(Window.partitionBy("stratum")) >= self.min_holdout
        )
        pooled_df = step_counts_df.withColumn(
            "stratum",
            F.coalesce(
                F.when(meets_min_holdout, F.col("stratum")), F.lit(POOLED_STRATUM)
            ),
        )
        histogram_df = materialize(
            pooled_df.groupBy("stratum", "passes_from").agg(
                F.sum("count").alias("count")
            ),
            "holdout",
        )
        alpha = (1 - self.confidence) / max(
            1, histogram_df.select("stratum").distinct().count()
        )
        calibrate = partial(_calibrate_stratum, self.max_false_rejection, alpha)
        return materialize(
            map_groups(histogram_df, ["stratum"], [], calibrate, _CALIBRATION_SCHEMA),
            "certificates",
        )


def propose_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """Greedily select rules and their cutoffs from the materialized ``labelled_df``.

    Each rule is scored on the rows that pass the rules already selected, so it is not tightened to reject documents
    that another rule handles easily. Ties between cutoffs go to the middle one, leaving a margin on both sides.
    """
    cutoffs: dict[str, float] = {}
    while remaining_rules := [rule for rule in RULES if rule not in cutoffs]:
        gains = _compute_cutoff_gains(labelled_df, remaining_rules)
        if gains.max() <= 0:
            break
        best_index = gains.max(axis=1).argmax()
        rule, best_steps = remaining_rules[best_index], np.flatnonzero(
            gains[best_index] == gains.max()
        )
        cutoffs[rule] = int(best_steps[len(best_steps) // 2]) / _CUTOFF_GRID_SIZE
        labelled_df = labelled_df.filter(_rule_ratio(rule) <= cutoffs[rule])
    return cutoffs


def binomial_tail(errors: int, trials: int, rate: float) -> float:
    """Return the exact binomial CDF, P(X <= ``errors``), for a ``rate`` strictly between 0 and 1."""
    counts = np.arange(1, errors + 1)
    log_ratios = np.log((trials - counts + 1) / counts * (rate / (1 - rate)))
    log_terms = trials * math.log1p(-rate) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return min(1.0, math.exp(np.logaddexp.reduce(log_terms)))


def binomial_upper_bound(errors: int, trials: int, error_chance: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the error rate at significance level ``error_chance``."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_tail(errors, trials, middle) > error_chance
            else (low, middle)
        )
    return high


def _compute_cutoff_gains(labelled_df: DataFrame, rules: Sequence[str]) -> np.ndarray:
    """Return bad documents rejected minus good documents rejected, for each rule and grid cutoff."""
    steps = F.posexplode(
        F.array(*[F.ceil(_rule_ratio(rule) * _CUTOFF_GRID_SIZE) for rule in rules])
    ).alias("rule", "step")
    gain = F.sum(1 - 2 * F.col("label"))
    step_gains = np.zeros((len(rules), _CUTOFF_GRID_SIZE + 1), np.int64)
    for rule, step, total in (
        labelled_df.select("label", steps).groupBy("rule", "step").agg(gain).collect()
    ):
        step_gains[rule, step] = total
    return step_gains.sum(axis=1, keepdims=True) - np.cumsum(step_gains, axis=1)


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.least(F.col(numerator) / F.greatest(denominator, F.lit(1)), F.lit(1.0))


def _required_relaxation(rule: str, cutoff: float) -> Column:
    """Return the minimum relaxation at which a document passes ``rule``."""
    return (_rule_ratio(rule) - cutoff) / (1 - cutoff)


def _calibrate_stratum(
    max_rate: float, error_chance: float, stratum: pa.RecordBatch
) -> Iterator[Columns]:
    min_passing_steps = to_numpy_array(stratum["passes_from"])
    counts = to_numpy_array(stratum["count"])
    errors = [
        int(counts[min_passing_steps > step].sum())
        for step in range(_RELAXATION_STEPS + 1)
    ]
    trials, step = int(counts.sum()), _RELAXATION_STEPS
    while step and binomial_tail(errors[step - 1], trials, max_rate) <= error_chance:
        step -= 1
    yield {
        "stratum": stratum["stratum"][:1],
        "relaxation": [step / _RELAXATION_STEPS],
        "holdout_size": [trials],
        "holdout_errors": [errors[step]],
        "rejection_bound": [
            (
                binomial_upper_bound(errors[step], trials, error_chance)
                if step < _RELAXATION_STEPS
                else 0.0
            )
        ],
    }
