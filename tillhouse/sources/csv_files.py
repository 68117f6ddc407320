"""Write CSV output for users and downstream tools, and read it back losslessly.

Quoting follows RFC 4180. Whitespace is preserved, null is an empty field and an empty string is ``""``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.runtime import run_concurrently
from tillhouse.sources.files import replace_output

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    # Spark reads "" as null unless nullValue is set to a sentinel; an unquoted empty field stays null.
    "nullValue": "\ufdd0null\ufdd0",
    # This defaults to the NUL character, which the parser would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``save_csv``."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def save_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a DataFrame as CSV to ``<output_dir>/<name>``, replacing any existing output, and read it back.

    Part files preserve the DataFrame's row order. Existing output is kept until the new write completes.
    """
    path = replace_output(
        df.sparkSession, output_dir, name, df.write.options(**CSV_DIALECT).csv
    )
    return read_csv(df.sparkSession, path, df.schema)


def save_all_csv(
    spark: SparkSession, outputs: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> dict[str, DataFrame]:
    """Build and write the named outputs concurrently, and read them back."""

    def save_output(name: str) -> DataFrame:
        return save_csv(outputs[name](), output_dir, name)

    return dict(
        zip(
            outputs,
            run_concurrently(spark, (partial(save_output, name) for name in outputs)),
        )
    )
