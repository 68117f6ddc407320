"""Tests for the physical plan properties that determine whether the jobs scale on a cluster."""

import re

import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import assert_matches_sql
from tillhouse.catalog import get_dataset_queries
from tillhouse.duckdb_sql import statement
from tillhouse.quality.validation import get_rejected_lines, with_loadable_flag
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.dataset import read_lines

QUERIES = get_dataset_queries()
SALTED_QUERIES = [
    "geographic_performance",
    "dashboard_extract",
    "csv_scan",
    "quarantine_followup",
]

# HotSpot does not JIT-compile methods larger than this.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=5)


def test_reports_prune_unused_columns(spark, samples, plan):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan(QUERIES["cohort_retention"](spark, f"{samples}/sf0.001")),
    )
    assert read_schemas == ["customer_id:string,sale_date:date"]


def test_fact_sales_uses_one_filtered_scan_and_one_shuffle(spark, samples, plan):
    plan_text = plan(QUERIES["build_fact_sales"](spark, f"{samples}/sf0.001"))
    assert "GreaterThanOrEqual(quantity,1.0)" in plan_text
    assert (
        len(re.findall(r"\) Scan parquet", plan_text))
        == len(re.findall(r"\) Exchange", plan_text))
        == 1
    )
    assert "Python" not in plan_text


@pytest.mark.parametrize("name", ["preview_lines", "top_products_per_category"])
def test_top_n_limit_is_applied_before_shuffle(spark, samples, plan, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan(QUERIES[name](spark, f"{samples}/sf0.001"), "simple"),
    )


@pytest.mark.parametrize(
    "name",
    ["category_brand_performance", "payment_revenue_share", "geographic_performance"],
)
def test_reports_avoid_scratch_space_and_distinct_count_expand(
    spark, samples, plan, monkeypatch, name
):
    monkeypatch.delattr("tillhouse.runtime.scratch_folder")
    assert "Expand" not in plan(QUERIES[name](spark, f"{samples}/sf0.001"))


def test_rollup_expands_rows_only_for_grouping_sets(spark, samples, plan):
    assert "gid" not in plan(QUERIES["geographic_rollup"](spark, f"{samples}/sf0.001"))


def test_revenue_exploration_uses_one_scan(spark, samples, plan):
    assert (
        len(
            re.findall(
                r"\) Scan parquet",
                plan(QUERIES["revenue_exploration"](spark, f"{samples}/sf0.001")),
            )
        )
        == 1
    )


def rejects(spark, data_dir):
    return get_rejected_lines(
        with_loadable_flag(read_lines(spark, data_dir), PERIOD_RULES), PERIOD_RULES
    )


@pytest.mark.parametrize(
    "job",
    [
        rejects,
        QUERIES["csv_scan"],
        QUERIES["validate_lines"],
        QUERIES["build_fact_sales"],
    ],
)
def test_generated_code_stays_below_jit_method_limit(
    spark, samples, plan, configure, job
):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(job(spark, f"{samples}/sf0.001"), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_results_match_with_auto_broadcast_disabled(spark, awkward, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(QUERIES[name](spark, awkward), statement(name), awkward)


@pytest.mark.parametrize(
    "name",
    [
        "build_dim_dates",
        "parse_invoice_dates",
        "late_arrivals",
        "monthly_customer_flow",
        "daily_sales_trend",
    ],
)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(
    spark, awkward, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/Asuncion",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_matches_sql(QUERIES[name](spark, awkward), statement(name), awkward)
