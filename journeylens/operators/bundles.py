"""Shuffle rows as compressed columnar batches when they only need repartitioning.

Spark's row-based shuffle takes three to five times as many bytes as the same rows in Parquet. A shuffle that only
distributes rows among files does not need to read them, so rows with the same destination can be batched as Parquet.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from journeylens.operators.slices import is_large

# Approximate number of bytes that a task buffers before flushing.
BUFFER_BYTES = 32 * 2**20


def repartition_in_batches(
    df: DataFrame, destination: str, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition ``df`` in compressed batches using ``shuffle``, which may only use the ``destination`` column.

    Small inputs are shuffled directly, without batching.
    """
    if not is_large(df):
        return shuffle(df)
    buffer_bytes = BUFFER_BYTES

    # Nested functions are pickled by value, so the executors do not need this library installed.
    def to_parquet_bytes(table: pa.Table) -> bytes:
        dict_cols = [
            name for name in table.column_names if is_low_cardinality(table[name])
        ]
        encodings = {
            field.name: (
                "DELTA_BYTE_ARRAY"
                if pa.types.is_string(field.type)
                else "DELTA_BINARY_PACKED"
            )
            for field in table.schema
            if field.name not in dict_cols
            and (pa.types.is_string(field.type) or pa.types.is_integer(field.type))
        }
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=dict_cols,
            column_encoding=encodings,
            write_statistics=False,
        )
        return sink.getvalue().to_pybytes()

    def is_low_cardinality(values: pa.ChunkedArray) -> bool:
        return not pa.types.is_nested(values.type) and 8 * pc.count_distinct(
            values
        ).as_py() < len(values)

    def pack_by_destination(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        payloads = []
        offset = 0
        sort_indices = pc.sort_indices(table[destination])
        destinations, counts = pc.value_counts(
            table[destination].take(sort_indices)
        ).flatten()
        table = table.take(sort_indices)
        for count in counts.to_pylist():
            payloads.append(to_parquet_bytes(table.slice(offset, count)))
            offset += count
        return pa.record_batch(
            [destinations, pa.array(payloads, pa.binary())], [destination, "_bundle"]
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches, pending_bytes = [], 0
        for batch in batches:
            pending_batches.append(batch)
            pending_bytes += batch.nbytes
            if pending_bytes >= buffer_bytes:
                yield pack_by_destination(pending_batches)
                pending_batches, pending_bytes = [], 0
        if pending_batches:
            yield pack_by_destination(pending_batches)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["_bundle"]:
                yield from pq.ParquetFile(
                    pa.BufferReader(payload.as_buffer())
                ).iter_batches(8192, use_threads=False)

    packed_df = df.mapInArrow(
        pack_batches,
        f"{destination} {df.schema[destination].dataType.simpleString()}, _bundle binary",
    )
    return shuffle(packed_df).mapInArrow(unpack_batches, df.schema)
