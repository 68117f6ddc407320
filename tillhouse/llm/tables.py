"""Helpers for intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import scratch_folder

# Small row groups keep files of long texts splittable and limit the size of write buffers.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each write finishes, instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, to truncate lineage and survive executor loss."""
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with releasing_shuffles(spark):
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Make ``narrow_df`` the build side of a shuffle hash join, so document texts are streamed rather than sorted.

    The build side grows with the corpus, so it is hashed per partition and never broadcast.
    """
    return narrow_df.hint("shuffle_hash")


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"working{i}") not in existing_names)


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return the column names, quoted so that dots and backticks are treated literally."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
