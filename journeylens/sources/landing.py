"""Readers and writers for the landing directory, which holds CSV files pending ingestion.

Two layouts are supported. Plain files are named ``<feed>*.csv`` and use their modification time as the delivery time.
Recorded deliveries embed their lineage so that it survives copying. Each line is prefixed with two extra
fields, the line number and the URL-encoded file name, and the delivery time is encoded in the path::

    feed=<feed>/delivered=<epoch microseconds>/file=<hash of the name>/piece=<n>/<any file>
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.functions.fields import parse_field, split_fields
from journeylens.operators.ordering import Ordering
from journeylens.sources.feeds import (
    FEEDS,
    INPUT_SCHEMAS,
    LOADED_AT,
    SOURCE_FILE,
    Feed,
    read_input,
)
from journeylens.sources.files import FileSystemClient, create_scratch_dir
from journeylens.sources.frames import materialize, create_small_df, union_all

# Longer files are split into chunks, each with a header, so that no single task has to write a whole file.
LINES_PER_CHUNK = 500_000

_RECORDED_HEADER = "line_no,file_name,"


def is_header() -> Column:
    return F.col("line_no") == 1


def is_blank() -> Column:
    return F.trim("line_text") == ""


def is_data_line() -> Column:
    return ~is_header() & ~is_blank()


def get_deliveries_dir(landing_dir: str, feed: Feed) -> str:
    """Return the directory that holds the feed's recorded deliveries."""
    return f"{landing_dir}/feed={feed.name}"


def write_deliveries(
    lines: DataFrame,
    landing_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write captured lines as recorded deliveries. A missing header defaults to the feed's declared columns."""
    partition_cols = ["feed", "delivered", "file", "piece"]
    chunked_df = lines.filter(
        F.col("feed").isin([feed.name for feed in feeds])
    ).withColumns(
        {
            "delivered": F.unix_micros("delivered_at"),
            "file": F.hex(F.xxhash64("file_name")),
            "piece": F.floor(F.col("line_no") / lines_per_piece),
        }
    )
    default_header = F.coalesce(
        *[F.when(F.col("feed") == feed.name, ",".join(feed.columns)) for feed in feeds]
    )
    file_header = F.min(F.when(is_header() & ~is_blank(), F.col("line_text")))
    headers_df = chunked_df.groupBy(*partition_cols).agg(
        F.concat(
            F.lit(_RECORDED_HEADER), F.coalesce(file_header, default_header)
        ).alias("value")
    )
    prefixed_line = F.concat_ws(
        ",", "line_no", F.url_encode("file_name"), "line_text"
    ).alias("value")
    (
        headers_df.unionByName(
            chunked_df.filter(~is_header()).select(
                *partition_cols, "line_no", prefixed_line
            ),
            allowMissingColumns=True,
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .select(*partition_cols, "value")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(landing_dir)
    )


def landed_files(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> str:
    """Write the ``feed_lines`` table in ``data_dir`` as CSV files to a new landing directory and return its path."""
    landing_dir = create_scratch_dir(spark, "landing")
    write_deliveries(read_input(spark, data_dir, "feed_lines"), landing_dir, feeds)
    return landing_dir


def _file_pattern(landing_dir: str, feed: Feed) -> str:
    """Return a glob pattern that matches the feed's files in both layouts."""
    return f"{landing_dir}/{{feed={feed.name},{feed.name}*.csv}}"


def _list_pending_paths(spark: SparkSession, landing_dir: str, feed: Feed) -> list[str]:
    fs = FileSystemClient(spark, landing_dir)
    fs.require(landing_dir)
    return [
        file_info.path for file_info in fs.matching(_file_pattern(landing_dir, feed))
    ]


def read_pending_files(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Parse each data line of the feed's pending files into a typed row with lineage. Malformed fields become null.

    Only empty lines, all-space lines and headers are skipped. Files are read in splits without line numbers, so
    a plain file's header is detected by any field that matches the feed's column name at the same position.
    """
    paths = _list_pending_paths(spark, landing_dir, feed)
    if not paths:
        return create_small_df(spark, [], feed.raw_schema)
    return _parse_data_rows(spark.read.text(paths, recursiveFileLookup=True), feed)


def capture_lines(
    spark: SparkSession, landing_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read every line of the pending files, numbered within its file, in the format the delivery checks expect."""
    feed_dfs = [
        _extract_delivered_lines(
            spark.read.text(paths, recursiveFileLookup=True)
        ).withColumn("feed", F.lit(feed.name))
        for feed in feeds
        if (paths := _list_pending_paths(spark, landing_dir, feed))
    ]
    if not feed_dfs:
        return create_small_df(spark, [], INPUT_SCHEMAS["feed_lines"])
    # IDs increase monotonically within each file split. Materialize them so they stay stable across reads.
    lines = materialize(
        union_all(feed_dfs).withColumn("line_id", F.monotonically_increasing_id()),
        "lines",
    )
    line_ordering = Ordering(
        ["file_path"], ["file_block_start", "line_id"], row_id="line_id"
    )
    line_no = F.coalesce("line_no", F.col("lines_before") + 1).alias("line_no")
    numbered_df = line_ordering.scan(lines, totals={"lines_before": F.lit(1)})
    return numbered_df.select(
        "line_id", "feed", "file_name", "delivered_at", line_no, "line_text"
    )


def read_deliveries_stream(
    spark: SparkSession, landing_dir: str, feed: Feed
) -> DataFrame:
    """Stream the feed's files as they arrive, producing the same rows as ``read_pending_files``."""
    return _parse_data_rows(
        spark.readStream.text(
            _file_pattern(landing_dir, feed), recursiveFileLookup=True
        ),
        feed,
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read plain CSV files with lineage for a feed with no declared schema yet. Schema inference adds a second scan."""
    lineage_cols = F.col("_metadata.file_modification_time").alias(
        LOADED_AT
    ), _decoded_file_name().alias(SOURCE_FILE)
    return spark.read.csv(path, header=True, escape='"', inferSchema=True).select(
        "*", *lineage_cols
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array. ``explode`` makes the split run once rather than per reference."""
    return lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line_text"))))
    )


def typed_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the ``fields`` of data lines into the feed's typed columns and add lineage."""
    typed_cols = [
        parse_field(F.get("fields", position), data_type).alias(name)
        for position, (name, data_type) in enumerate(feed.types.items())
    ]
    return lines.select(
        *typed_cols,
        F.col("delivered_at").alias(LOADED_AT),
        F.col("file_name").alias(SOURCE_FILE),
    )


def _parse_data_rows(text_df: DataFrame, feed: Feed) -> DataFrame:
    is_column_name = F.zip_with(
        "fields",
        F.lit(feed.columns),
        lambda field, name: F.lower(F.trim(field)) == name,
    )
    looks_like_header = (F.col("file_block_start") == 0) & F.array_contains(
        is_column_name, True
    )
    lines = with_fields(_extract_delivered_lines(text_df).filter(~is_blank()))
    return typed_rows(
        lines.filter(~F.coalesce(is_header(), looks_like_header, F.lit(False))), feed
    )


def _extract_delivered_lines(text_df: DataFrame) -> DataFrame:
    """Extract the original lines from text files in either layout. Only recorded deliveries have a ``line_no``."""
    delivered_micros = F.regexp_extract(
        "_metadata.file_path", "/delivered=(-?[0-9]+)/file=", 1
    ).try_cast("long")
    is_recorded = delivered_micros.isNotNull()
    parts = F.split("value", ",", 3)
    return text_df.select(
        F.coalesce(
            F.timestamp_micros(delivered_micros), "_metadata.file_modification_time"
        ).alias("delivered_at"),
        F.when(is_recorded, F.url_decode(F.get(parts, 1)))
        .otherwise(_decoded_file_name())
        .alias("file_name"),
        F.when(is_recorded, F.coalesce(parts[0].try_cast("long"), F.lit(1))).alias(
            "line_no"
        ),
        F.when(is_recorded, F.get(parts, 2))
        .otherwise(F.col("value"))
        .alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )


def _decoded_file_name() -> Column:
    """Decode the file name. Spark reports it URI-encoded, where ``+`` is a literal plus sign rather than a space."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
