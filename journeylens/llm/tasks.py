"""Run NumPy code inside Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from journeylens.sources.files import FileSystemClient, create_scratch_dir

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Process texts in slices small enough to fit in the CPU cache along with their derived arrays.
SLICE_BYTES = 2**19

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_MAX_PARTS_PER_BATCH = 1024

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()
_SHIP_LIBRARY_LOCK = Lock()


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. It yields name-to-column mappings of any length."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            results = function(batch for batch in batches if batch.num_rows)
            ordered_columns = (
                [result[name] for name in spark_schema.names] for result in results
            )
            yield from _coalesce_batches(
                pa.record_batch(columns, schema=arrow_schema)
                for columns in ordered_columns
            )

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the non-null ``keys`` and apply ``function`` to each group, sorted by ``order``.

    The caller must bound the group size. Small groups share an Arrow batch, which is much cheaper than transferring
    each one separately.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in _align_batches_to_groups(batches, keys):
            yield from function(group)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., np.ndarray | pa.Array],
    return_type: str,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a text column and any additional columns."""
    _prepare_session(spark)

    def process_slices(*columns: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            results = [
                function(*[column[row_slice] for column in columns])
                for row_slice in slice_by_bytes(columns[0])
            ]
            return pa.concat_arrays(
                [
                    result if isinstance(result, pa.Array) else pa.array(result)
                    for result in results
                ]
            )

    # Mark as nondeterministic so Spark does not push down a filter on the result and evaluate the UDF twice.
    return F.arrow_udf(process_slices, return_type).asNondeterministic()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches``, each with approximately ``size`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], size):
            yield batch[row_slice]


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of ``texts``, each under ``size`` bytes excluding its last row."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def split_by_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> list[pa.RecordBatch]:
    """Split ``batch`` wherever any of the non-null ``keys`` changes value."""
    key_changes = [
        to_numpy_array(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    boundaries = np.flatnonzero(np.any(key_changes, axis=0)) + 1
    return [
        batch[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows])
    ]


def to_numpy_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Temporarily use the system memory pool, and release unused memory on exit.

    Workers are reused across tasks, and Arrow's default allocator would retain their peak allocation.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        pa.system_memory_pool().release_unused()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= _BATCH_BYTES or len(pending) == _MAX_PARTS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        continues_group = bool(pending) and all(
            batch[key][0] == pending[0][key][0] for key in keys
        )
        for group_slice in split_by_keys(batch, keys):
            if pending and not continues_group:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(group_slice)
            continues_group = False
    if pending:
        yield pa.concat_batches(pending)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors, and cap the Arrow batch size for long texts unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))
    with _SHIP_LIBRARY_LOCK:
        if spark.sparkContext not in _CONTEXTS_WITH_LIBRARY:
            _ship_library(spark)
            _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the zipped package through the shared scratch directory, so executors do not need it installed."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_dir(spark, 'code')}/{package_dir.name}-tasks.zip"
    fs = FileSystemClient(spark, path)
    fs.create(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))
