"""Split CSV files into records in parallel, with support for multiline quoted fields.

Files are read as plain text lines, so one file can be split across tasks. Whether a line starts inside a
quoted field depends on the preceding lines: each one preserves, sets or toggles the quote state.
Lines are merged only from an opening quote to a valid closing quote. An unterminated quote therefore
corrupts only its own line, which is quarantined, and does not consume the following records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillhouse.runtime import materialize

# Number of consecutive lines per window partition, each processed by a single task.
BLOCK_LINES = 1 << 20

# Patterns for the text up to a closing quote, complete comma-terminated fields, and an unclosed final field.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELDS = rf'(?:"{_QUOTED}",|(?!")[^,]*+,)*+'
_LEFT_OPEN = rf'{_FIELDS}"{_QUOTED}\z'


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the ``*.csv`` files at ``path`` as text lines, each tagged with its input ``split``."""
    split = F.struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return (
        reader.options(lineSep="\n", pathGlobFilter="*.csv")
        .text(path)
        .select(split.alias("split"), "value")
    )


def landed_rows(raw_df: DataFrame) -> DataFrame:
    """Convert text lines to landed rows. Files are identified by full path and ordered by ``landed_at``."""
    lines = _assign_row_ids(raw_df)
    if not lines.filter("opens").isEmpty():
        lines = _merge_multiline_records(lines)
    return lines.select(
        "row_id",
        *_file_metadata_columns("split"),
        F.regexp_replace("value", r"\r\z", "").alias("row_text"),
    )


def list_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name`` and ``landed_at`` for the ``*.csv`` files at or below ``path``, without reading them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return reader.load(path).select(*_file_metadata_columns("_metadata"))


def _file_metadata_columns(metadata_col: str) -> tuple[Column, Column]:
    # Spark returns the path as a URI, where a plus sign is literal and must not be decoded to a space.
    file_name = F.expr(f"url_decode(replace({metadata_col}.file_path, '+', '%2B'))")
    return file_name.alias("file_name"), F.unix_micros(
        f"{metadata_col}.file_modification_time"
    ).alias("landed_at")


def _assign_row_ids(raw_df: DataFrame) -> DataFrame:
    """Read the lines once, adding a gapless ``row_id`` and flagging those that leave a quote open as a record start."""
    without_bom = raw_df.withColumn(
        "value", F.ltrim("value", F.lit("\N{BYTE ORDER MARK}"))
    )
    opens_quote = F.col("value").contains('"') & F.col("value").rlike(
        rf"\A{_LEFT_OPEN}"
    )
    lines = materialize(
        without_bom.withColumns(
            {"serial": F.monotonically_increasing_id(), "opens": opens_quote}
        ),
        "lines",
    )
    # One row per input split, so this is no larger than Spark's own file listing.
    splits = lines.groupBy("split").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    offsets = splits.selectExpr(
        "split", "first", "sum(size) OVER (ORDER BY split) - size - first AS shift"
    )
    return lines.join(materialize(offsets, "splits"), "split").selectExpr(
        "serial + shift AS row_id",
        "split",
        "value",
        "opens",
        "split.file_block_start = 0 AND serial = first AS leads",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines from each opening quote to its closing quote into a single row."""
    value = F.col("value")
    can_continue = ~F.col("leads") & value.rlike(rf'\A{_QUOTED}(?:\z|"\r?\z|",)')
    stays_open = value.rlike(rf'\A{_QUOTED}(?:\z|",{_LEFT_OPEN})')
    # A line that cannot continue an open quoted field terminates it and starts a new record.
    transitions = lines.filter(F.col("leads") | value.contains('"')).select(
        "row_id",
        "opens",
        can_continue.alias("fits"),
        F.when(can_continue, stays_open).otherwise(F.col("opens")).alias("keeps_open"),
    )
    events = materialize(transitions.filter("opens OR NOT keeps_open"), "quotes")

    toggle = F.expr("int(opens AND NOT keeps_open)")
    toggle_counts = _with_preceding_aggregate(events, F.sum, toggle).withColumn(
        "flips", F.expr("ifnull(near, 0) + ifnull(far, 0)")
    )
    state_reset = F.when(
        F.expr("opens = keeps_open"),
        F.struct("row_id", F.expr("int(opens) + flips AS state")),
    )
    is_continuation = F.expr("fits AND (coalesce(near, far).state + flips) % 2 = 1")
    states = materialize(
        _with_preceding_aggregate(toggle_counts, F.max, state_reset).select(
            "*", is_continuation.alias("continues")
        ),
        "quotes",
    )
    closing_lines = _with_preceding_aggregate(
        states, F.max, F.expr("IF(continues, NULL, row_id)")
    ).filter("continues AND NOT keeps_open")
    start_id = F.coalesce("near", "far")
    spans = closing_lines.select(
        start_id.alias("start"),
        F.explode(F.sequence(start_id, "row_id")).alias("row_id"),
    )
    spans = materialize(spans, "spans")

    sorted_lines = F.sort_array(F.collect_list(F.struct("row_id", "value")))["value"]
    merged_df = (
        lines.join(spans, "row_id")
        .groupBy("start")
        .agg(F.min("split"), F.array_join(sorted_lines, "\n"))
    )
    return materialize(
        lines.join(spans, "row_id", "anti")
        .select("row_id", "split", "value")
        .union(merged_df),
        "records",
    )


def _with_preceding_aggregate(
    events: DataFrame, agg_func: Callable[[Column], Column], value: Column
) -> DataFrame:
    """Add running aggregates over preceding events: ``near`` within the same block, ``far`` over earlier blocks."""
    blocks = events.drop("near", "far").withColumn(
        "block", F.expr(f"row_id DIV {BLOCK_LINES}")
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_totals = blocks.groupBy("block").agg(agg_func(value).alias("total"))
    prefix_totals = block_totals.select(
        "block", agg_func(F.col("total")).over(preceding.orderBy("block")).alias("far")
    )
    within_block_agg = agg_func(value).over(
        preceding.partitionBy("block").orderBy("row_id")
    )
    return blocks.join(prefix_totals, "block").withColumn("near", within_block_agg)
