"""A lookup join that salts hot keys to handle skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import size_in_bytes

# Hash buckets per shuffle partition for counting keys; high enough that few other keys collide with a hot key.
BUCKETS_PER_PARTITION = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one or a few rows per key, as an inner, left, semi or anti join.

    A lookup table within Spark's broadcast threshold uses a regular join. Otherwise the join keys are
    scanned once to detect skew; pass ``like`` to scan a cheaper DataFrame instead of ``df``. Rows with
    hot keys are salted in proportion to the skew, and the matching lookup rows are replicated for each
    salt value. The salt is a hash of all columns, so select only the needed ones first. Adaptive query
    execution alone can miss this skew because it relies on compressed size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    if size_in_bytes(lookup_df) <= sql_conf.autoBroadcastJoinThreshold():
        return df.join(lookup_df, keys, how)

    partitions = sql_conf.numShufflePartitions()
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_PARTITION * partitions))
    salt_factors = _compute_salt_factors(
        df if like is None else like, bucket, partitions
    )
    if not salt_factors:
        return df.join(lookup_df, keys, how)

    # Safe to broadcast: each hot bucket holds over half a partition's rows, so there are fewer than two per partition.
    hot_buckets = F.broadcast(
        spark.sql(f"VALUES {', '.join(map(str, salt_factors))} AS hot (_cell, _shares)")
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_buckets, bucket == F.col("_cell"), "left")
            .withColumn("_salt", salt)
            .drop("_cell", "_shares")
        )

    salt_factor = F.coalesce("_shares", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.hash(*df.columns), salt_factor))
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_factors(
    df: DataFrame, bucket: Column, partitions: int
) -> list[tuple[int, int]]:
    """Return each hot bucket with the salt factor that splits it into quarters of an average partition."""
    counts = df.groupBy(bucket.alias("cell")).count()
    load_factor = F.try_divide(
        F.col("count").cast("double") * partitions,
        counts.select(F.sum("count")).scalar(),
    )
    hot_buckets = counts.select("cell", F.ceil(4 * load_factor).alias("shares")).filter(
        "shares > 2"
    )
    return [tuple(row) for row in hot_buckets.collect()]
