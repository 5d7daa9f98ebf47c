"""Remove boilerplate lines that occur in many documents, such as menus, footers and licence notices.

A line's *key* is the line with leading and trailing ASCII whitespace stripped and A to Z lowercased. Keys are
identified by a 128-bit hash, so individual lines are never shuffled or joined as text.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from journeylens.llm.perfect_hash import CountTable
from journeylens.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    to_numpy_array,
    split_by_keys,
    make_text_udf,
)
from journeylens.llm.texts import utf8_rows
from journeylens.operators.joins import look_up
from journeylens.sources.frames import materialize

SHARD_KEYS = 2**20
MAX_BROADCAST_KEYS = 2**22

_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_PROBES_PER_LANE = 2**22


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of document frequencies for line keys that occur in at least ``min_documents`` documents.

    ``shards`` is a materialized DataFrame with one serialized ``CountTable`` per ``shard``. Rarer keys, the vast
    majority, are counted but not stored, so their lookups fail the fingerprint check.
    """

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_documents: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_documents: int,
        min_length: int = 1,
        shard_keys: int = SHARD_KEYS,
    ) -> "LineIndex":
        """Index the frequent line keys of at least ``min_length`` code points, about ``shard_keys`` per shard."""
        batch_counts = map_batches(
            docs.select("text"),
            partial(_count_line_keys, min_length),
            "low long, high long, documents long",
        )
        counts = batch_counts.groupBy("low", "high").agg(
            F.sum("documents").alias("documents")
        )
        frequent = materialize(
            counts.filter(F.col("documents") >= min_documents), "line-counts"
        )
        n_keys = frequent.count()
        n_shards = max(1, -(-n_keys // shard_keys))
        sharded = frequent.withColumn("shard", F.pmod("low", F.lit(n_shards)))
        shards = map_groups(
            sharded, ["shard"], [], _build_shard, "shard long, hits long, table binary"
        )
        return cls(materialize(shards, "line-index"), n_shards, n_keys, min_documents)

    def drop_lines(
        self,
        docs: DataFrame,
        min_documents: int | None = None,
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Remove lines whose key occurs in at least ``min_documents`` documents (by default, all indexed lines).

        An index of up to ``max_broadcast_keys`` keys is broadcast, which avoids shuffling the documents. A larger
        index is probed by shuffling line hashes to its shards. Both strategies return the same rows.
        """
        spark = docs.sparkSession
        threshold = max(1, min_documents or self.min_documents)
        if threshold < self.min_documents:
            raise ValueError(
                f"the index holds only keys of at least {self.min_documents} documents"
            )
        nested_docs = docs.select(F.struct("*").alias("doc"))
        if self.n_keys <= max_broadcast_keys:
            tables = {
                row.shard: CountTable.from_bytes(row.table)
                for row in self.shards.collect()
            }
            tables_bc = spark.sparkContext.broadcast(tables)
            n_shards = self.n_shards

            def clean_texts(texts: pa.Array) -> pa.Array:
                return _remove_frequent_lines(
                    texts,
                    lambda keys: _lookup_counts(tables_bc.value, n_shards, keys)
                    >= threshold,
                )

            cleaned = make_text_udf(spark, clean_texts, _CLEANED_SCHEMA)("doc.text")
        else:
            nested_docs = nested_docs.withColumn(
                "sender", F.xxhash64("doc.doc_id", "doc.text")
            )
            nested_docs = look_up(nested_docs, self._answers(docs, threshold), "sender")
            cleaned = make_text_udf(spark, _remove_listed_lines, _CLEANED_SCHEMA)(
                "doc.text", "frequent"
            )

        added_cols = ("n_lines", "n_dropped")
        doc_cols = [name for name in docs.columns if name.lower() not in added_cols]
        struct_by_col = {
            name: "cleaned" if name in ("text", *added_cols) else "doc"
            for name in (*doc_cols, *added_cols)
        }
        columns = [
            F.col(struct_name)[name].alias(name)
            for name, struct_name in struct_by_col.items()
        ]
        return nested_docs.withColumn("cleaned", cleaned).select(*columns)

    def _answers(self, docs: DataFrame, threshold: int) -> DataFrame:
        """Return the ``frequent`` keys per document hash (``sender``), omitting documents that have none.

        Document hash collisions are harmless: they only add extra frequent keys to the list.

        Each shard is salted into several buckets (``lane``), each handled by a task that loads the table once and
        streams probes against it. To mitigate skew from very common lines, a shard gets extra buckets in proportion
        to its total document frequency (``hits``).
        """
        n_shards = self.n_shards
        min_buckets = -(
            -int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n_shards
        )
        n_buckets = (min_buckets + F.floor(F.col("hits") / _PROBES_PER_LANE)).alias(
            "lanes"
        )
        keyed_docs = docs.select(F.xxhash64("doc_id", "text").alias("sender"), "text")
        probes = map_batches(
            keyed_docs,
            partial(_emit_probes, n_shards),
            "sender long, shard long, key binary",
        )
        probes = probes.join(
            materialize(self.shards.select("shard", n_buckets), "lanes"), "shard"
        )
        probes = probes.select(
            "shard", F.pmod("sender", "lanes").alias("lane"), "sender", "key"
        )
        tables = self.shards.select(
            "shard",
            F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("lane"),
            "table",
        )
        partitioned = tables.unionByName(probes, allowMissingColumns=True).repartition(
            "shard", "lane"
        )
        partitioned = partitioned.sortWithinPartitions(
            "shard", "lane", F.isnull("table")
        )
        matches = map_batches(
            partitioned, partial(_resolve_probes, threshold), "sender long, key binary"
        )
        return matches.groupBy("sender").agg(F.collect_set("key").alias("frequent"))


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove every line whose key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. Add each document's original line count (``n_lines``) and removed line count (``n_dropped``).

    Texts are split and rejoined on line feeds; a null or empty text counts as one empty line and is returned empty.
    A key is counted at most once per row, and duplicate rows are counted separately. Other columns pass through
    unless their names collide with the two added columns. Empty input returns an empty result.
    """
    return LineIndex.build(docs, min_documents, min_length).drop_lines(docs)


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _to_uint64_pairs(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return keys[:, 0].view(np.int64) % n_shards


def _count_line_keys(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        doc_counts = Counter(
            chain.from_iterable(
                set(_line_keys(text)) for text in utf8_rows(batch["text"])
            )
        )
        eligible_keys = [
            key for key in doc_counts if len(key.decode(errors="replace")) >= min_length
        ]
        low, high = (
            _to_uint64_pairs(map(xxh3_128_digest, eligible_keys)).view(np.int64).T
        )
        yield {
            "low": low,
            "high": high,
            "documents": [doc_counts[key] for key in eligible_keys],
        }


def _build_shard(counts: pa.RecordBatch) -> Iterator[Columns]:
    keys = np.column_stack(
        [to_numpy_array(counts["low"]), to_numpy_array(counts["high"])]
    ).view(np.uint64)
    doc_counts = to_numpy_array(counts["documents"])
    table = CountTable.build(keys, doc_counts)
    yield {
        "shard": counts["shard"][:1],
        "hits": [doc_counts.sum()],
        "table": [table.to_bytes()],
    }


def _lookup_counts(
    tables: Mapping[int, CountTable], n_shards: int, keys: np.ndarray
) -> np.ndarray:
    shard_ids = _get_shard_ids(keys, n_shards)
    counts = np.zeros(len(keys), np.int64)
    for shard_id, table in tables.items():
        in_shard = shard_ids == shard_id
        counts[in_shard] = table.look_up(keys[in_shard])
    return counts


def _remove_frequent_lines(
    column: pa.Array, is_frequent: Callable[[np.ndarray], np.ndarray]
) -> pa.StructArray:
    texts = utf8_rows(column)
    n_lines = np.array([text.count(b"\n") + 1 for text in texts])
    keys = _to_uint64_pairs(
        xxh3_128_digest(key) for text in texts for key in _line_keys(text)
    )
    keep_masks = np.split(~is_frequent(keys), np.cumsum(n_lines)[:-1])
    kept_lines = [
        list(compress(text.split(b"\n"), mask.tolist()))
        for text, mask in zip(texts, keep_masks, strict=True)
    ]
    cleaned_texts = pa.array(
        [b"\n".join(lines) for lines in kept_lines], pa.binary()
    ).view(pa.string())
    n_dropped = n_lines - [len(lines) for lines in kept_lines]
    return pa.StructArray.from_arrays(
        [cleaned_texts, n_lines, n_dropped], ["text", "n_lines", "n_dropped"]
    )


def _remove_listed_lines(column: pa.Array, frequent: pa.ListArray) -> pa.StructArray:
    frequent_keys = set(frequent.flatten().to_pylist())
    return _remove_frequent_lines(
        column, lambda keys: np.array([key.tobytes() in frequent_keys for key in keys])
    )


def _emit_probes(n_shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        keys_per_doc = [set(_line_keys(text)) for text in utf8_rows(batch["text"])]
        digests = [xxh3_128_digest(key) for key in chain.from_iterable(keys_per_doc)]
        doc_hashes = np.repeat(
            to_numpy_array(batch["sender"]),
            [len(doc_keys) for doc_keys in keys_per_doc],
        )
        yield {
            "sender": doc_hashes,
            "shard": _get_shard_ids(_to_uint64_pairs(digests), n_shards),
            "key": digests,
        }


def _resolve_probes(
    threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    table = None
    for bucket in chain.from_iterable(
        split_by_keys(batch, ["shard", "lane"]) for batch in batches
    ):
        if bucket["table"][0].is_valid:
            table = CountTable.from_bytes(bucket["table"][0].as_py())
            bucket = bucket[1:]
        matches = bucket.filter(
            table.look_up(_to_uint64_pairs(utf8_rows(bucket["key"]))) >= threshold
        )
        yield {"sender": matches["sender"], "key": matches["key"]}
