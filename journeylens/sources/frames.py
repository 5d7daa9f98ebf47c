"""DataFrame helpers: unions, status rows, materialization and input size estimates."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from journeylens.sources.files import create_scratch_dir

COMPRESSION = "zstd"

_UNKNOWN_SIZE = 2**63 - 1


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. ``fill_missing`` fills missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job status report. Uses Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``path`` and read it back, so it is computed only once."""
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in a scratch directory on shared storage.

    The copy survives executor loss, truncates the lineage, supports column pruning, and gives Spark an
    accurate size for broadcast join decisions.
    """
    return materialize_at(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` from Spark's file listing, without triggering a job."""
    return sum(_scan_sizes(df))


def known_input_bytes(df: DataFrame) -> int:
    """Like ``input_bytes``, but exclude inputs of unknown size, which Spark reports as ``Long.MaxValue``."""
    return sum(size for size in _scan_sizes(df) if size < _UNKNOWN_SIZE)


def _scan_sizes(df: DataFrame) -> list[int]:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return [scans.apply(index).stats().sizeInBytes() for index in range(scans.size())]
