"""Helpers for running vectorised code in Spark tasks, slicing Arrow batches to bound worker memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.tables import unique_column_name

SLICE_BYTES = 2 << 20
# Fixed per-row overhead, so that slices of empty rows are also bounded.
ROW_BYTES = 512


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string or list array with about ``slice_size`` bytes or elements. Rows are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    row_sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    for start, end in iter_key_ranges((np.cumsum(row_sizes) - row_sizes) // slice_size):
        yield values[start:end]


def iter_key_ranges(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the half-open (start, end) ranges of consecutive rows with equal keys."""
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return pairwise([0, *boundaries.tolist(), len(keys[0])] if len(keys[0]) else [])


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting flat ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sanitized_text() -> Column:
    """Return ``text`` in a form Python can decode: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence[Any]],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    ``compute`` maps a slice of ``source`` to one array per new column. Only ``source`` is sent to Python.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, slice_size):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(compute(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimiser from duplicating the UDF call in each filter on its result.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    temp_column = unique_column_name(df)
    with_result = df.withColumn(temp_column, udf(source))
    return with_result.withColumns(
        {name: F.col(temp_column)[name] for name in return_type.names}
    ).drop(temp_column)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even on workers that cannot import its class."""

    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size so that each worker receives it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
