"""Bloom filter pre-filtering to avoid shuffling wide rows that have no matching key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.runtime import materialize

# Maximum number of 64-bit words (one per row) in a filter. Keeps it broadcastable for any number of keys.
WORDS = 1 << 20

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the ``key`` column. False positives are possible, but false negatives are not.

    Matches still need an exact join or aggregation, so a saturated filter affects performance but not correctness.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, key: str, df: DataFrame) -> BloomFilter:
        """Build a filter from the keys in ``df``."""
        return cls._of_hashes(key, _hash_keys(key, df))

    @classmethod
    def of_repeated(cls, key: str, *dfs: DataFrame) -> BloomFilter:
        """Build a filter from the duplicate keys in the union of ``dfs``. Only key hashes are shuffled."""
        counts_df = (
            union_all(_hash_keys(key, df) for df in dfs).groupBy("_hash").count()
        )
        return cls._of_hashes(key, counts_df.filter("count > 1"))

    @classmethod
    def _of_hashes(cls, key: str, hashes_df: DataFrame) -> BloomFilter:
        words_df = hashes_df.groupBy(F.expr(f"pmod(_hash, {WORDS}) AS _word")).agg(
            F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")
        )
        return cls(key, materialize(words_df, "sieve"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without a shuffle."""
        hashed_df = df.withColumn("_hash", F.xxhash64(self.key))
        probed_df = hashed_df.join(
            F.broadcast(self.words), F.expr(f"pmod(_hash, {WORDS}) = _word"), "left"
        )
        might_match = F.expr(f"(({_BIT_MASK_SQL}) & ~ifnull(_bits, 0L)) = 0")
        candidates_df, unmatched_df = (
            probed_df.filter(condition).drop("_hash", "_word", "_bits")
            for condition in (might_match, ~might_match)
        )
        return candidates_df, unmatched_df

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df)[0]


def _hash_keys(key: str, df: DataFrame) -> DataFrame:
    return df.select(F.xxhash64(key).alias("_hash"))
