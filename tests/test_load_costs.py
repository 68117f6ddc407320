"""Test that loads shuffle only the required rows and produce the same tables regardless of execution strategy."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import make_table_df, line, rows, write_file
from tillhouse.modelling import changes as history
from tillhouse.modelling import star
from tillhouse.modelling.sale_lines import build_sale_lines
from tillhouse.operators.sieve import BloomFilter
from tillhouse.plans.reporting import run_clean_pipeline
from tillhouse.quality.validation import loadable_lines
from tillhouse.runtime import scratch_folder
from tillhouse.schemas import RAW_COLUMNS, SALES
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.feeds import FeedFormat, read_feed
from tillhouse.sources.files import SharedPath
from tillhouse.sources.warehouse import Warehouse


def orders(order_ids, **overrides):
    """Build one invoice line per order ID, distributed across three months."""
    return [
        line(i, date(2025, 1 + i % 3, 1), invoice_no=str(i), **overrides)
        for i in order_ids
    ]


def collect_sale_amounts(warehouse):
    sales_df = Warehouse.open(warehouse.spark, warehouse.root).table(SALES)
    return sorted(
        (int(order), amount)
        for order, amount in rows(sales_df, "order_id", "total_sale_amount")
    )


@pytest.fixture
def rows_into(monkeypatch):
    """Return a helper that patches a function to record the row count of each sales DataFrame passed as its first argument."""

    def spy_on(module, name):
        original_func = getattr(module, name)
        row_counts = []

        def record_row_count(df, /, *args, **kwargs):
            if SALES.key in df.columns:
                row_counts.append(df.count())
            return original_func(df, *args, **kwargs)

        monkeypatch.setattr(module, name, record_row_count)
        return row_counts

    return spy_on


@pytest.mark.parametrize("words, most_caught", [(1, 1002), (1 << 20, 110)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_caught
):
    monkeypatch.setattr("tillhouse.operators.sieve.WORDS", words)
    keys_df = spark.range(1002).selectExpr("IF(id < 1000, string(id), NULL) AS k")
    matched, unmatched = map(
        rows,
        BloomFilter.of_repeated("k", keys_df, keys_df.filter("k LIKE '%0'")).split(
            keys_df
        ),
    )
    assert set(matched) >= {(None,), *((str(i),) for i in range(0, 1000, 10))}
    assert (
        len(matched) <= most_caught
        and len(matched) + len(unmatched) == 1002
        and not set(matched) & set(unmatched)
    )


def test_validation_does_not_reparse_csv_records(spark, tmp_path, capsys):
    values = (str(line(1).get(column.name, "")) for column in RAW_COLUMNS)
    (tmp_path / "sales.csv").write_text(
        f"{','.join(column.header for column in RAW_COLUMNS)}\n{','.join(values)}\n"
    )
    valid_df = loadable_lines(
        read_feed(spark, str(tmp_path), FeedFormat.CSV), PERIOD_RULES
    )
    valid_df.explain("formatted")
    assert "regexp_extract_all" not in capsys.readouterr().out
    assert rows(valid_df, "invoice_no", "revenue") == [("1001", 200)]


def test_overview_by_batch_compares_only_duplicate_and_existing_sales(spark, rows_into):
    existing_df = star.facts(
        build_sale_lines(
            make_table_df(spark, "invoice_lines", orders(range(10))), PERIOD_RULES
        )
    )
    lines_df = make_table_df(
        spark,
        "invoice_lines",
        orders(range(9, 50)) + orders([20], batch_no=2, revenue=5.0),
    )
    dedup_input_counts = rows_into(history, "collapse")
    overview_df = history.overview_by_batch(
        build_sale_lines(lines_df, PERIOD_RULES), existing_df, lines_df
    )
    assert rows(overview_df, "batch_no", "sale_count", "gross_revenue") == [
        (1, 50, 10_000),
        (2, 50, 9_805),
    ]
    assert dedup_input_counts == [3]


def test_clean_pipeline_sorts_only_duplicate_sales_and_removes_scratch_files(
    spark, tmp_path, rows_into
):
    source = write_file(
        tmp_path / "lines.parquet", "invoice_lines", orders([*range(50), 7])
    )
    scratch_dir = SharedPath(spark, scratch_folder(spark, "probe").rpartition("/")[0])
    dedup_input_counts = rows_into(star, "collapse")
    initial_entries = scratch_dir.names()
    reports = run_clean_pipeline(
        spark, source, str(tmp_path / "warehouse"), PERIOD_RULES
    )
    assert rows(reports["shipping_performance"], "total_shipments") == [(50,)]
    assert dedup_input_counts == [2] and scratch_dir.names() == initial_entries
