"""Pre-load validation of the files in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import NUMBER_PATTERN, INTEGER_PATTERN
from tillhouse.functions.text import unless_missing_token
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import with_row_number
from tillhouse.runtime import materialize
from tillhouse.schemas import IGNORED_BY_LOADS, RAW_COLUMNS
from tillhouse.sources.landing import (
    parse_file_headers,
    is_upload_complete,
    with_fields,
)

REQUIRED_HEADERS = sorted(
    column.header for column in RAW_COLUMNS if column.name not in IGNORED_BY_LOADS
)


def check_files(landed_df: DataFrame) -> DataFrame:
    """Report each landed file's short and long record counts, missing columns, and whether it is ready to load.

    For a duplicate file, ``copy_of`` names the earliest file with the same rows in the same order.
    """
    headers = parse_file_headers(landed_df)
    file_stats = (
        with_fields(landed_df, headers)
        .groupBy("file_name")
        .agg(
            F.count_if("is_record").alias("record_count"),
            F.expr("count_if(is_record AND surplus < 0) AS short_records"),
            F.expr("count_if(is_record AND surplus > 0) AS long_records"),
            F.bit_xor(F.xxhash64("row_text")).alias("checksum"),
        )
    )
    file_stats = materialize(file_stats, "files")
    missing_cols = F.array_except(F.lit(REQUIRED_HEADERS), "header")
    return (
        file_stats.join(headers, "file_name")
        .join(_find_duplicate_files(landed_df, file_stats), "file_name", "left")
        .select(
            "file_name",
            "record_count",
            "short_records",
            "long_records",
            F.array_join(missing_cols, ",").alias("missing_columns"),
            "copy_of",
            (
                is_upload_complete()
                & (F.size(missing_cols) == 0)
                & (F.col("record_count") > 0)
            ).alias("ready"),
        )
    )


def _find_duplicate_files(landed_df: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return the files that duplicate an earlier file, with the original's name as ``copy_of``.

    The order-independent checksum rules out most files without a shuffle. The remaining candidates get a
    240-bit digest of their numbered rows, XOR-aggregated in chunks so that no task holds a whole file.
    """
    duplicate_checksums = file_stats.groupBy("checksum").count().filter("count > 1")
    candidates = file_stats.join(duplicate_checksums, "checksum", "semi").select(
        "file_name"
    )
    row_hashes = lookup_join(landed_df, candidates, "file_name").select(
        "file_name", "row_id", F.sha2("row_text", 256).alias("hash")
    )
    numbered_df = with_row_number(row_hashes, ["file_name"], ["row_id"], "position")
    positional_hashes = numbered_df.withColumn(
        "hash", F.sha2(F.concat_ws(":", "position", "hash"), 256)
    )
    chunks = (
        F.bit_xor(F.conv(F.substring("hash", start, 15), 16, 10).cast("bigint"))
        for start in (1, 16, 31, 46)
    )
    digests = positional_hashes.groupBy("file_name").agg(
        F.array(*chunks).alias("digest"), F.min("row_id").alias("header_id")
    )
    originals = digests.groupBy("digest").agg(
        F.min_by("file_name", "header_id").alias("copy_of")
    )
    return (
        digests.join(originals, "digest")
        .filter("file_name <> copy_of")
        .select("file_name", "copy_of")
    )


def infer_column_types(landed_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each fully uploaded file, to reveal schema drift.

    Any non-numeric value makes a column ``string``. Integers are ``bigint`` only if none are missing,
    matching tools without nullable integers; that is how an id ends up as ``17850.0``.
    """
    uploaded_df = landed_df.filter(is_upload_complete())
    headers = parse_file_headers(uploaded_df)
    records = with_fields(uploaded_df, headers).filter("is_record")
    value = F.col("value")
    cells = records.selectExpr(
        "file_name",
        "posexplode(IF(surplus > 0, NULL, concat(fields, array_repeat('', -surplus)))) AS (place, value)",
    ).withColumn("value", unless_missing_token(value))
    column_stats = cells.groupBy("file_name", "place").agg(
        F.count("*").alias("examined"),
        F.count(value).alias("filled"),
        F.count_if(value.rlike(NUMBER_PATTERN)).alias("number_count"),
        F.count_if(value.rlike(INTEGER_PATTERN)).alias("whole"),
    )
    columns = headers.selectExpr(
        "file_name", "posexplode(header) AS (place, column_name)"
    )
    return (
        columns.join(column_stats, ["file_name", "place"], "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "place + 1 AS field_no",
            "column_name",
            """CASE WHEN examined = 0 OR filled > number_count THEN 'string'
                WHEN whole = examined THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
            "examined - filled AS missing_count",
            "number_count",
            "filled - number_count AS text_count",
        )
    )
