"""Tests for column expressions against Python's numeric, string and date handling."""

import csv
import io
import math
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillhouse.functions import dates, keys, numbers, text

CENT = Decimal("0.01")


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on columns given as lists."""

    def evaluate_expression(expression, *columns):
        df = spark.createDataFrame(
            pa.table({f"c{index}": values for index, values in enumerate(columns)})
        )
        return (
            df.select(expression(*map(F.col, df.columns)))
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_expression


def random_texts(alphabet, count=3000):
    rng = Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(count)]


def test_clean_label_matches_python_strip_and_title(evaluate):
    texts = [
        "t-shirt",
        "men's",
        "4k tv",
        "USA",
        "In-Store",
        "ΟΔΟΣ",
        *random_texts("abZY  __-'4\t\n\xa0éßǆﬁİ灯🎁$\\"),
    ]
    assert evaluate(text.clean_label, texts) == [
        value.strip().title() for value in texts
    ]


def test_clean_label_preserves_null_and_handles_long_strings(evaluate):
    long_text = "a-b " * 50_000 + " " * 50_000 + "end"
    assert evaluate(
        text.clean_label, [None, text.WHITE_SPACE, long_text, long_text.title()]
    ) == [None, "", *[long_text.title()] * 2]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trips_csv_writer_output(evaluate, quoting):
    fields = [*random_texts('a ,,""\n\r\\灯'), '",' * 100_000, "", ""]
    records = [fields[start : start + 3] for start in range(0, len(fields), 3)]

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(text.csv_fields, [to_csv_line(record) for record in records])
        == records
    )


def test_quote_inside_unquoted_field_is_literal(evaluate):
    assert evaluate(text.csv_fields, ['1,12" pan,2']) == [["1", '12" pan', "2"]]


def test_to_cents_rounds_from_decimal_representation(evaluate):
    rng = Random(2)
    amounts = [
        rng.randint(-(10**digits), 10**digits) / 1000
        for digits in range(1, 11)
        for _ in range(5000)
    ]
    expected = [
        Decimal(repr(amount)).quantize(CENT, ROUND_HALF_UP) for amount in amounts
    ]
    assert evaluate(numbers.to_cents, amounts) == expected


def test_to_cents_returns_null_for_missing_or_out_of_range_amounts(evaluate):
    amounts = [
        None,
        math.nan,
        math.inf,
        1e300,
        numbers.MONEY_UPPER_BOUND,
        math.nextafter(numbers.MONEY_UPPER_BOUND, 0),
    ]
    assert evaluate(numbers.to_cents, amounts) == [*[None] * 5, Decimal("99999999.99")]


@pytest.mark.parametrize("rate", ["0.05", "0.19"])
def test_sales_tax_rounds_from_exact_value_of_float_product(evaluate, rate):
    rng = Random(3)
    revenues = [
        cents / 100
        for cents in (*range(1, 100_001), *rng.sample(range(10**10), 50_000))
    ]
    expected = [
        Decimal(revenue * float(rate)).quantize(CENT, ROUND_HALF_EVEN)
        for revenue in revenues
    ]
    assert (
        evaluate(lambda revenue: numbers.sales_tax(revenue, Decimal(rate)), revenues)
        == expected
    )


def test_means_and_percentages_avoid_double_rounding(evaluate):
    totals = [Decimal("49999.99"), Decimal("0.01"), Decimal("-0.01"), Decimal("5.00")]
    counts = [10_000_000, 2, 2, 0]
    assert evaluate(numbers.mean_money, totals, counts) == [0, CENT, -CENT, None]
    percentages = evaluate(numbers.percentage, [1, -1, 1, 1], [800, 800, 20_001, 0])
    assert percentages == [Decimal("0.13"), Decimal("-0.13"), 0, None]


def test_parse_number_accepts_only_finite_decimal_numbers(evaluate):
    texts = [
        "10.9",
        "-.5e1",
        "+7.",
        "3000000000",
        "1e999",
        "two",
        "12,50",
        "0x10",
        "1d",
        "Infinity",
        "",
        "٣",
    ]
    assert evaluate(numbers.parse_number, texts) == [10.9, -5, 7, 3e9, *[None] * 8]


def test_date_from_parts_returns_null_for_invalid_dates(evaluate):
    parts = [
        (y, m, d)
        for y in (24, 999, 1000, 1900, 2024, 9999, 10_000)
        for m in range(14)
        for d in range(-1, 33)
    ]

    def to_date_or_none(year, month, day):
        try:
            return date(year, month, day) if year >= 1000 else None
        except ValueError:
            return None

    assert evaluate(dates.date_from_parts, *zip(*parts)) == [
        to_date_or_none(*part) for part in parts
    ]


def test_till_time_ignores_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    texts = [
        "2024-03-10 02:30:00",
        "2024-02-30 10:00:00",
        "2024-03-10",
        "2024-03-10 02:30:00\n",
    ]
    assert evaluate(dates.till_time, texts) == [
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        None,
    ]


def test_canonical_ids(evaluate):
    raw_ids = [
        "0042",
        "42.0",
        "42.5",
        "000",
        "9" * 18,
        "9" * 19,
        "42.",
        "-1",
        " 42",
        "42\n",
        "4e1",
        "A1",
        "",
        None,
    ]
    assert evaluate(keys.canonical_id, raw_ids) == [
        "42",
        "42",
        "42",
        "0",
        "9" * 18,
        *[None] * 9,
    ]


def test_warehouse_keys(evaluate):
    assert evaluate(keys.sale_id, ["1001"], ["501"], [date(2025, 1, 15)]) == [
        "0a555bf63dea988f"
    ]
    assert evaluate(keys.shipping_id, ["straße ", None], ["Usa", "UK"]) == [
        "SHIP_STRASSE _USA",
        None,
    ]
