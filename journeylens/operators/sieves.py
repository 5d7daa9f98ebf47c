"""Split rows by key membership using Bloom filters, so that only the keys are shuffled."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.operators.joins import broadcast_if_small, null_safe_join
from journeylens.sources.frames import materialize_at

# Maximum number of 64-bit words in a Bloom filter, regardless of key count. This bounds the broadcast size.
MAX_WORDS = 2**20


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter on the ``keys`` columns. It has no false negatives, and more false positives as it fills up."""

    keys: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, path: str) -> "Sieve":
        """Build a filter from the rows of ``keys_df``, stored in the new directory ``path``. Null is a valid key."""
        word_index, bitmask = _place(keys_df.columns)
        words = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        return cls(keys_df.columns, materialize_at(words, path))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        word_index, bitmask = _place(self.keys)
        might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
        joined = df.join(F.broadcast(self.words), word_index == F.col("_word"), "left")
        return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
            ~might_match
        ).drop("_word", "_bits")


@dataclass(frozen=True)
class ExactSieve:
    """A Bloom filter (``sieve``) and its false positives (``mistaken``).

    Rows are shuffled only if there are too many false positives to broadcast.
    """

    sieve: Sieve
    mistaken: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, probe_df: DataFrame, folder: str) -> "ExactSieve":
        """Build a filter from the materialized ``keys_df`` that is exact for every key in ``probe_df``."""
        bloom_filter = Sieve.of(keys_df, f"{folder}/words")
        candidates, _ = bloom_filter.split(probe_df.select(*bloom_filter.keys))
        false_positives = null_safe_join(
            candidates, keys_df, bloom_filter.keys, "left_anti"
        ).distinct()
        return cls(
            bloom_filter,
            broadcast_if_small(materialize_at(false_positives, f"{folder}/mistaken")),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows that match one of the filter's keys and those that do not."""
        candidates, unmatched = self.sieve.split(df)
        matched, false_positives = (
            null_safe_join(candidates, self.mistaken, self.sieve.keys, how)
            for how in ("anti", "semi")
        )
        return matched, unmatched.unionByName(false_positives)


def _place(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and the bitmask of its three bit positions in that word."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bits = [
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 48, 56)
    ]
    return F.pmod(key_hash, F.lit(MAX_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
