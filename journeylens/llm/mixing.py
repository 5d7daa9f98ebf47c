"""Mix sources to target weights under a curriculum, using only built-in Spark functions.

A source's *schedule* lists its weight at evenly spaced knots from the start of training (0) to the end (1), with
linear interpolation between them. The schedule's integral determines how many words the source contributes, and the
running integral is its cumulative demand. A document's *position* is the point in training at which that demand
reaches the document's offset within its source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.llm.texts import word_count
from journeylens.operators.joins import null_safe_join
from journeylens.sources.frames import materialize

Schedule = Sequence[float]

_SAMPLE_HASH_BITS = 40
_RANGES_PER_PARTITION = 4


def schedules_by_source(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0.0,)
) -> Column:
    """Map each source to its schedule by name, falling back to ``default``."""
    schedule_col = _schedule_literal(default)
    for source, weights in schedules.items():
        schedule_col = F.when(
            F.col("source").eqNullSafe(source), _schedule_literal(weights)
        ).otherwise(schedule_col)
    return schedule_col


def round_robin_schedules(schedules: Sequence[Schedule]) -> Column:
    """Assign ``schedules`` round-robin to the sources, sorted in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.array(*map(_schedule_literal, schedules)), source_index % len(schedules)
    )


@dataclass(frozen=True)
class Curriculum:
    """A data mix of ``budget_share`` times the corpus size, weighted by ``schedules``.

    Build ``schedules`` with ``schedules_by_source`` or ``round_robin_schedules``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight.
    Whole documents are sampled in the order of a hash of ``doc_id`` and ``seed``, so results are deterministic and
    each source is within half a document of its target.

    A null source is treated as its own source. Documents of size 0 or null are never sampled. Duplicate rows and
    rows with a null id are separate documents. Empty input returns an empty result. Input columns pass through,
    except that an added column replaces one of the same name.
    """

    schedules: Column
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def place(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Annotate every document with its ``size`` (in words by default), its source's ``source_size`` and
        ``target``, its total sampled size across epochs (``taken``), and the ``positions`` of its copies.
        """
        added_cols = ["size", "source_size", "target", "taken", "positions"]
        return _restore_doc_columns(self._placed(docs, size), docs, added_cols)

    def training_order(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return one row per sampled document copy, with its zero-based ``epoch``, globally sorted by ``position``."""
        copies = self._placed(docs, size).select(
            "doc", "lot", F.posexplode("positions").alias("epoch", "position")
        )
        return _restore_doc_columns(
            copies.orderBy("position", "lot"), docs, ["epoch", "position"]
        )

    def _placed(self, docs: DataFrame, size: Column | None) -> DataFrame:
        """Compute each document's training positions from a running sum of sizes within its source.

        Documents are ordered by sample hash (``lot``) and split into hash ranges (``stretch``), so the running sum
        can be computed in parallel.
        """
        n_ranges = _RANGES_PER_PARTITION * int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_hash = F.shiftrightunsigned(
            F.xxhash64("doc_id", F.lit(self.seed)), 64 - _SAMPLE_HASH_BITS
        )
        hashed_docs = docs.select(
            F.struct("*").alias("doc"),
            "doc_id",
            F.greatest(
                word_count("text") if size is None else size.cast("long"), F.lit(0)
            ).alias("size"),
            sample_hash.alias("lot"),
            # A single non-null key lets the join and the window share a shuffle.
            F.struct(
                "source",
                F.shiftright(sample_hash * n_ranges, _SAMPLE_HASH_BITS).alias("number"),
            ).alias("stretch"),
        )
        totals = materialize(
            hashed_docs.groupBy("stretch").agg(F.sum("size").alias("total")),
            "stretches",
        )
        totals = totals.withColumn("source", F.col("stretch.source"))
        source_window = Window.partitionBy("source").orderBy("stretch.number")
        range_offsets = totals.withColumn(
            "start", F.sum("total").over(source_window) - F.col("total")
        )
        range_offsets = null_safe_join(
            range_offsets, self._targets(totals), ["source"], "inner"
        )

        range_window = Window.partitionBy("stretch").orderBy("lot", "doc_id", "size")
        running_size = F.sum("size").over(
            range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        doc_offsets = hashed_docs.withColumn("so_far", running_size).join(
            materialize(range_offsets, "starts"), "stretch"
        )
        doc_offsets = doc_offsets.withColumn(
            "middle", F.col("start") + F.col("so_far") - F.col("size") / 2
        )

        # A copy is sampled if its midpoint offset falls within the source's target.
        n_epochs = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
        n_copies = F.when(F.col("size") > 0, n_epochs).otherwise(0).cast("int")
        positions = F.transform(
            F.array_repeat("middle", n_copies),
            lambda midpoint, epoch: _inverse_cumulative_demand(
                (midpoint + epoch * F.col("source_size")) / F.col("target")
            ),
        )
        return doc_offsets.withColumns(
            {"taken": n_copies * F.col("size"), "positions": positions}
        )

    def _targets(self, totals: DataFrame) -> DataFrame:
        """Return one row per source with its size, schedule ``weights``, cumulative ``areas`` and ``target``.

        The budget is allocated by water-filling. Sources are exhausted in ascending order of supply per unit weight.
        Each prefix of exhausted sources gives a candidate rate, the remaining budget divided by the remaining weight,
        and the true rate is the maximum. The unpartitioned windows process only one row per source.
        """
        sources = totals.groupBy("source").agg(F.sum("total").alias("source_size"))
        sources = sources.withColumn("weights", self.schedules).withColumn(
            "areas", _cumulative_areas(F.col("weights"))
        )
        mean_weight = F.element_at("areas", -1) / (F.size("weights") - 1)
        sources = sources.withColumns(
            {
                "weight": mean_weight,
                "supply": F.col("source_size") * float(self.max_epochs),
            }
        )

        global_window = Window.partitionBy()
        supply_window = Window.orderBy(
            F.try_divide("supply", "weight").asc_nulls_last(), "source"
        )
        budget = F.sum("source_size").over(global_window) * self.budget_share
        allocated = F.sum("supply").over(supply_window) - F.col("supply")
        remaining_weight = F.sum("weight").over(
            supply_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        )
        rates = sources.withColumn(
            "rate",
            F.coalesce(F.try_divide(budget - allocated, remaining_weight), F.lit(0.0)),
        )
        target = F.least("supply", F.max("rate").over(global_window) * F.col("weight"))
        return rates.select(
            "source", "source_size", "weights", "areas", target.alias("target")
        )


def _schedule_literal(weights: Schedule) -> Column:
    if not weights or not all(weight >= 0 for weight in weights):
        raise ValueError(
            f"a schedule needs one or more weights, none negative: {weights}"
        )
    knots = [float(weight) for weight in weights]
    return F.lit(knots * 2 if len(knots) == 1 else knots)


def _cumulative_areas(weights: Column) -> Column:
    """Integrate a schedule up to each knot, using the trapezoidal rule with unit spacing."""

    def integrate_to_knot(weight: Column, knot_index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(weights, 1, knot_index), F.lit(0.0), lambda acc, x: acc + x
        )
        return prefix_sum + (weight - weights[0]) / 2

    return F.transform(weights, integrate_to_knot)


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the training position at which a source reaches ``fraction`` of its total demand.

    Cumulative demand is quadratic between adjacent knots.
    """
    target_area = fraction * F.element_at("areas", -1)
    n_segments = F.size("weights") - 1
    segment = F.size(
        F.filter(
            F.slice("areas", 2, n_segments - 1),
            lambda knot_area: knot_area < target_area,
        )
    )
    remaining_area = target_area - F.get("areas", segment)
    start_weight = F.get("weights", segment)
    slope = F.get("weights", segment + 1) - start_weight
    end_weight = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0))
    )
    return (
        segment
        + F.coalesce(
            F.try_divide(2 * remaining_area, start_weight + end_weight), F.lit(0.0)
        )
    ) / n_segments


def _restore_doc_columns(
    df: DataFrame, docs: DataFrame, added_cols: Sequence[str]
) -> DataFrame:
    doc_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return df.select(*doc_cols, *added_cols)
