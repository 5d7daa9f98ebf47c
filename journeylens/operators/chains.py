"""Traverse linked lists of any length by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.operators.joins import look_up
from journeylens.sources.frames import materialize, union_all


def traverse_chains(nodes: DataFrame) -> DataFrame:
    """Return the rows of ``nodes`` reachable from an ``is_start`` node, with their zero-based ``step``.

    ``nodes`` should be materialized. A chain ends where ``next`` matches no ``node``. Chains must not merge or
    contain cycles. Each iteration doubles the pointer distance, so the number of iterations is logarithmic in the
    length of the longest chain, and no task holds a whole chain.
    """
    pointers = nodes.select(
        "node", "next", F.when(F.col("is_start"), 0).cast("long").alias("step")
    )
    step_dfs = [pointers.dropna(subset="step").drop("next")]
    stride = 1
    while not (visited := pointers.dropna(subset="step")).isEmpty():
        step_dfs.append(
            visited.select(
                F.col("next").alias("node"), (F.col("step") + stride).alias("step")
            )
        )
        successors = pointers.select(
            F.col("node").alias("next"), F.col("next").alias("after_next")
        )
        jumps = look_up(pointers, successors, "next", "inner").join(
            step_dfs[-1].toDF("node", "arrival"), "node", "left"
        )
        doubled = jumps.select(
            "node",
            F.col("after_next").alias("next"),
            F.coalesce("step", "arrival").alias("step"),
        )
        pointers = materialize(doubled, "chains")
        stride = 2 * stride
    return nodes.join(union_all(step_dfs), "node")
