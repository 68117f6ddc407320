"""Column expressions for label normalization and CSV parsing."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that spreadsheets and export tools write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_UNCASED_RUN_PATTERN = r"[^a-zA-Z \p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"
_WORD_BREAK = "_ "
_CLEAN_TEXT_PATTERN = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*+)'


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize each run of cased letters: ``t-shirt`` gives ``T-Shirt`` and ``4k`` gives ``4K``.

    ``initcap`` treats only spaces as word boundaries, so a temporary marker is inserted after each run of other
    uncased characters. Underscores in the input get one too, so they cannot be mistaken for a marker.
    """
    marked_text = F.regexp_replace(text, _UNCASED_RUN_PATTERN, f"$0{_WORD_BREAK}")
    return F.replace(F.initcap(marked_text), F.lit(_WORD_BREAK))


def clean_label(text: Column) -> Column:
    """Trim and title-case a label, with a fast path for the common case where it is already normalized."""
    return F.when(text.rlike(_CLEAN_TEXT_PATTERN), text).otherwise(
        title_case(strip(text))
    )


def matches_label(text: Column, label: str, case_sensitive: bool) -> Column:
    """Check whether a string equals the given label, optionally ignoring case."""
    return text == label if case_sensitive else F.upper(text) == label.upper()


def unless_missing_token(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*_missing_token_literals()), text)


@cache
def _missing_token_literals() -> tuple[Column, ...]:
    return tuple(map(F.lit, MISSING_TOKENS))


def csv_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields.

    Unlike ``from_csv``, this needs no fixed schema, so files with different headers share one scan
    and a truncated record can be distinguished from one with empty trailing fields.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
