"""Test validation boundary cases, data quality check failures and price outlier detection."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import make_table_df, line, rows, sale, table, write_dataset
from tillhouse.profiling.cleaning import parse_till_times
from tillhouse.quality.prices import find_price_outliers
from tillhouse.quality.suite import QualityError, require_quality
from tillhouse.quality.validation import (
    loadable_lines,
    get_rejected_lines,
    with_loadable_flag,
)
from tillhouse.schemas import STORED_TABLES
from tillhouse.settings import PERIOD_RULES, BusinessRules
from tillhouse.sources.dataset import read_tables

# Each case is (overrides for a valid line, expected failed rules or None).
BOUNDARY_CASES = [
    ({"day": date(2020, 1, 1)}, None),
    ({"day": date(2025, 6, 30)}, None),
    ({"day": date(2019, 12, 31)}, "date_out_of_window"),
    ({"day": date(2025, 7, 1)}, "date_out_of_window"),
    ({"sale_month": None}, "missing_key,date_out_of_window"),
    ({"customer_id": None}, "missing_key"),
    ({"customer_id": "guest"}, "malformed_id"),
    ({"quantity": 0.99}, "load_limit"),
    ({"quantity": 2.0**31 - 0.5}, None),
    ({"quantity": 2.0**31}, "load_limit"),
    ({"quantity": math.nan}, "non_positive_amount,load_limit"),
    ({"revenue": math.inf}, "non_positive_amount,load_limit"),
    ({"revenue": 0.005}, None),
    ({"revenue": math.nextafter(0.005, 0)}, "load_limit"),
    ({"unit_price": 99_999_999.994}, None),
    ({"unit_price": 99_999_999.995}, "load_limit"),
    ({"discount": -0.004}, None),
    ({"discount": -0.005}, "load_limit"),
    ({"description": "🎁" * 255}, None),
    ({"description": "x" * 256}, "load_limit"),
    ({"region": "x" * 39}, None),
    ({"region": "x" * 38 + "ß"}, "load_limit"),
    ({"region": "ΐ" * 13}, None),
    ({"region": "ΐ" * 14}, "load_limit"),
    ({"sale_hour": None}, "load_limit"),
    ({"sale_hour": None, "order_type": None}, None),
]


def test_every_line_is_valid_or_rejected_with_reasons(spark):
    lines_df = make_table_df(
        spark,
        "invoice_lines",
        [line(i, **overrides) for i, (overrides, _) in enumerate(BOUNDARY_CASES)],
    )
    rejected_rows = rows(
        get_rejected_lines(with_loadable_flag(lines_df, PERIOD_RULES), PERIOD_RULES),
        "line_id",
        "failed_rules",
    )
    valid_rows = [
        (line_id, None)
        for (line_id,) in rows(loadable_lines(lines_df, PERIOD_RULES), "line_id")
    ]
    assert sorted(rejected_rows + valid_rows) == [
        (i, reasons) for i, (_, reasons) in enumerate(BOUNDARY_CASES)
    ]


def test_date_window_ends_today_by_default(spark):
    days = [date.today() - timedelta(2), date.today() + timedelta(2)]
    lines_df = make_table_df(
        spark, "invoice_lines", [line(i, day) for i, day in enumerate(days)]
    )
    assert rows(loadable_lines(lines_df, BusinessRules()), "sale_date") == [(days[0],)]


@pytest.mark.parametrize(
    "setting", [{"launch_date": date(2019, 12, 31)}, {"tax_rate": Decimal(5)}]
)
def test_business_rules_reject_settings_that_violate_constraints(setting):
    with pytest.raises(ValueError):
        BusinessRules(**setting)


def test_strict_parsing_rejects_malformed_timestamps_but_allows_nulls(spark):
    lines = [line(1, invoice_date="2025-01-15 10:00:00"), line(2)]
    assert (
        parse_till_times(
            make_table_df(spark, "invoice_lines", lines), strict=True
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="Line 3 .* '15/01/2025'"):
        parse_till_times(
            make_table_df(
                spark, "invoice_lines", [*lines, line(3, invoice_date="15/01/2025")]
            ),
            strict=True,
        )


def test_quality_error_lists_all_failed_checks(spark, tmp_path):
    dataset = write_dataset(
        tmp_path,
        fact_sales=[
            sale(1, amount="0.00"),
            sale(2, day=date(2019, 1, 1), sale_id=None),
        ],
    )
    with pytest.raises(QualityError) as exc_info:
        require_quality(read_tables(spark, dataset, STORED_TABLES), PERIOD_RULES)
    assert str(exc_info.value).split("; ") == [
        "stored before_launch: 1 rows",
        "stored customer_orphans: 2 rows",
        "stored positive_amounts: 1 rows",
        "stored product_orphans: 2 rows",
        "stored sale_key: 1 rows",
    ]


def outliers(spark, **prices_by_product):
    product_prices = [
        (product, Decimal(price))
        for product, prices in prices_by_product.items()
        for price in prices
    ]
    records = [(line_id, *entry) for line_id, entry in enumerate(product_prices)]
    sales_df = table(
        spark, "line_id bigint, product_id string, unit_price decimal(10,2)", records
    )
    return sorted(rows(find_price_outliers(sales_df).drop("line_id")))


def test_iterative_detection_finds_outliers_masked_by_larger_ones(spark):
    actual = outliers(
        spark,
        hidden=["10.00"] * 30 + ["100.00", "10000.00", "99999999.99"],
        steady=["5.00"] * 30,
    )
    assert actual == [
        ("hidden", 100, 3, 10.0),
        ("hidden", 10_000, 2, 10.0),
        ("hidden", Decimal("99999999.99"), 1, 10.0),
    ]


def test_price_at_threshold_is_not_an_outlier(spark):
    """One differing price in ten is exactly three standard deviations from the mean; 12.50 is exactly 25% above a mean of 10."""
    actual = outliers(
        spark,
        on_deviation=["0.07"] * 9 + ["99999999.99"],
        past_deviation=["1.00"] * 10 + ["9.00"],
        on_quarter=["9.90"] * 25 + ["12.50"],
        past_quarter=["9.90"] * 25 + ["12.51"],
    )
    assert actual == [
        ("past_deviation", 9, 1, 1.0),
        ("past_quarter", Decimal("12.51"), 1, 9.9),
    ]
