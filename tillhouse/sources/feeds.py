"""Input formats for invoice lines, with batch and streaming readers."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.text import unless_missing_token
from tillhouse.runtime import materialize, repartition_if_few_splits
from tillhouse.schemas import CLEANED_COLUMNS, LANDED_ROWS_SCHEMA, LINES_SCHEMA, to_ddl
from tillhouse.sources.csv_files import CSV_READ_OPTIONS
from tillhouse.sources.files import SharedPath, require_input
from tillhouse.sources.landing import to_invoice_lines
from tillhouse.sources.records import landed_rows, scan_text

# Limits the work lost to a failure when a stream starts on a large backlog.
FILES_PER_TRIGGER = 2_000


class FeedFormat(Enum):
    """The format of the invoice line files at an input path."""

    LINES = "lines"
    """Parquet files of typed lines, numbered by ``batch_no`` and ``line_id``."""
    CSV = "csv"
    """Point-of-sale CSV exports with a header; each file is one batch."""
    LANDED_ROWS = "landed-rows"
    """Parquet files containing the unparsed records of point-of-sale exports."""
    CLEANED = "cleaned"
    """The cleaning job's CSV output, treated as one batch."""

    def scan(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        """Read the files using this format's declared schema."""
        if self is FeedFormat.CSV:
            return scan_text(reader, path)
        if self is FeedFormat.CLEANED:
            # Part files from one write differ only in their numbers; the rest of the name identifies the write.
            write_id = F.regexp_replace(
                "_metadata.file_path", r"part-\d+-(.*)-c\d+\.csv$", "$1"
            ).alias("file_name")
            return (
                reader.schema(to_ddl(CLEANED_COLUMNS))
                .options(**CSV_READ_OPTIONS)
                .csv(path)
                .select("*", write_id)
            )
        return reader.schema(
            LINES_SCHEMA if self is FeedFormat.LINES else LANDED_ROWS_SCHEMA
        ).parquet(path)

    def to_lines(self, raw_df: DataFrame) -> DataFrame:
        """Convert scanned rows to invoice lines. The input must contain complete source batches."""
        if self is FeedFormat.LINES:
            return repartition_if_few_splits(raw_df, "line_id")
        if self is FeedFormat.CLEANED:
            string_cols = {
                name: unless_missing_token(F.col(name))
                for name, dtype in raw_df.dtypes
                if dtype == "string"
            }
            return repartition_if_few_splits(raw_df, "line_id").withColumns(
                {
                    **string_cols,
                    "batch_no": F.lit(0),
                    "received_at": timestamp_ntz_literal(),
                }
            )
        records = repartition_if_few_splits(
            raw_df if self is FeedFormat.LANDED_ROWS else landed_rows(raw_df), "row_id"
        )
        # Materialize so Spark does not inline record parsing into every rule that checks a field.
        return materialize(to_invoice_lines(records), "typed-lines")


def read_feed(
    spark: SparkSession, path: str, feed_format: FeedFormat = FeedFormat.LINES
) -> DataFrame:
    """Read all invoice lines at or below ``path``. Fails fast with ``FileNotFoundError`` if there are no files."""
    require_input(spark, path)
    raw_df = feed_format.scan(spark.read.option("recursiveFileLookup", True), path)
    if not raw_df.inputFiles():
        raise FileNotFoundError(f"No finished file has landed in {path}")
    return feed_format.to_lines(raw_df)


def stream_feed(
    spark: SparkSession,
    path: str,
    feed_format: FeedFormat = FeedFormat.LINES,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw rows of files arriving at or below ``path``, reading each file once."""
    require_input(spark, path)
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or glob, so express a single file as a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return feed_format.scan(reader, path)
