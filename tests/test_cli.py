"""End-to-end CLI tests, from raw CSV ingestion to reports, including exit codes."""

import pytest

from tests.support import sale, read_saved_csv_rows, write_dataset
from tests.till_exports import CORRECTION, INITIAL_BATCH, drop
from tillhouse.cli import main
from tillhouse.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spark")


def run(*args, **options):
    flags = (
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    )
    return main([*args, *flags])


def test_backfill_watch_and_maintenance_commands(spark, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    output = tmp_path / "output"
    load_options = {"warehouse": warehouse, "today": "2025-06-30"}
    drop(tmp_path / "backlog", "monday.csv", INITIAL_BATCH)
    drop(tmp_path / "backlog", "a correction.csv", CORRECTION)
    assert run("init", warehouse=warehouse) == 0
    assert (
        run("backfill", input=tmp_path / "backlog", output=output, **load_options) == 0
    )
    assert [
        row["gross_revenue"] for row in read_saved_csv_rows(output, "overview_by_batch")
    ] == ["612.50", "1012.50"]

    # Re-ingesting the first file reverts the correction.
    drop(tmp_path / "landing", "monday.csv", INITIAL_BATCH)
    assert run("settle", warehouse=warehouse) == 0
    assert run("watch", input=tmp_path / "landing", **load_options) == 0
    assert (
        run(
            "merge-staged",
            dataset=write_dataset(tmp_path / "staged"),
            warehouse=warehouse,
        )
        == 0
    )
    assert run("report", warehouse=warehouse, output=output) == 0
    assert [
        row["gross_revenue"] for row in read_saved_csv_rows(output, "sales_overview")
    ] == ["612.50"]

    capsys.readouterr()
    assert run("obsolete", warehouse=warehouse) == 0
    obsolete_dirs = capsys.readouterr().out.split()
    tables = Warehouse.open(spark, str(warehouse)).tables()
    active_files = [file for df in tables.values() for file in df.inputFiles()]
    assert obsolete_dirs and not any(
        directory in file for directory in obsolete_dirs for file in active_files
    )


def test_failures_return_exit_code_one(tmp_path):
    dataset = write_dataset(tmp_path / "data", fact_sales=[sale(1, sale_id="x")])
    warehouse = tmp_path / "warehouse"
    assert run("report", warehouse=warehouse, output=tmp_path) == 1
    assert run("init", warehouse=warehouse, from_dataset=dataset) == 0
    assert run("load", input=tmp_path / "absent.csv", warehouse=warehouse) == 1
    assert run("check", warehouse=warehouse) == 1
    assert run("intake", input=tmp_path / "absent", warehouse=warehouse) == 1


def test_query_output_is_saved_under_query_name(samples, tmp_path):
    assert (
        run("query", "top_countries", dataset=f"{samples}/sf0.001", output=tmp_path)
        == 0
    )
    assert [
        int(row["revenue_rank"])
        for row in read_saved_csv_rows(tmp_path, "top_countries")
    ] == list(range(1, 11))
