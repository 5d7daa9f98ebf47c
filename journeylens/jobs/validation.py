"""Validate the lines of a delivery and quarantine the invalid ones for review."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.jobs.steps import run_concurrently
from journeylens.plans import deliveries
from journeylens.sources.feeds import FEEDS
from journeylens.sources.files import temporary_folder
from journeylens.sources.landing import typed_rows
from journeylens.sources.tables import Table

QUARANTINE = "quarantine"


def validate_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to ``<feed>_accepted`` as typed rows, and invalid lines to ``quarantine`` with their reasons.

    Each data line is validated once, staged by destination and written to exactly one table. Returns one row per
    violation.
    """
    spark = lines.sparkSession
    is_valid = F.array_size("reasons") == 0
    checked_df = deliveries.check_lines(lines).withColumns(
        {
            "destination": F.when(
                is_valid, F.concat("feed", F.lit("_accepted"))
            ).otherwise(QUARANTINE),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    )
    transforms = {
        QUARANTINE: lambda rejected_df: rejected_df.drop("fields", "destination"),
        **{f"{feed.name}_accepted": partial(typed_rows, feed=feed) for feed in FEEDS},
    }
    with temporary_folder(spark, "validation") as temp_dir:
        checked_df.write.parquet(f"{temp_dir}/checked", partitionBy="destination")
        staged_df = spark.read.schema(checked_df.schema).parquet(f"{temp_dir}/checked")

        def write_table(name: str) -> None:
            Table(spark, f"{output_dir}/{name}").replace(
                transforms[name](staged_df.filter(F.col("destination") == name))
            )

        run_concurrently(spark, write_table, transforms)
    return deliveries.list_violations(Table(spark, f"{output_dir}/{QUARANTINE}").read())
