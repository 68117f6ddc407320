"""Tests that streaming matches batch results regardless of micro-batch boundaries, ordering, restarts or retries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import write_edge_case_dataset
from tests.support import (
    assert_matches_sql,
    line,
    rows,
    sale,
    read_saved_csv_rows,
    write_dataset,
    write_file,
)
from tests.till_exports import (
    CORRECTED_SALE_ID,
    CORRECTION,
    INITIAL_BATCH,
    HEADER,
    drop,
)
from tillhouse.duckdb_sql import statement
from tillhouse.quality.validation import with_loadable_flag
from tillhouse.schemas import SALES
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.dataset import read_lines
from tillhouse.sources.editions import Snapshot
from tillhouse.sources.feeds import FeedFormat, stream_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import queries
from tillhouse.streaming.ingest import find_modified_files, watch_folder
from tillhouse.streaming.revenue import daily_revenue, start_daily_revenue_stream

STREAMING_QUERIES = [
    "stream_validation_counts",
    "stream_daily_revenue",
    "stream_category_revenue",
    "stream_cohort_activity",
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=3)


def stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture
def crash_after_next_publication(monkeypatch):
    """Return a callable that injects one failure between publish and checkpoint commit, forcing a micro-batch replay."""
    original_publish = Snapshot.publish

    def publish_and_crash(snapshot):
        monkeypatch.setattr(Snapshot, "publish", original_publish)
        original_publish(snapshot)
        raise RuntimeError("power cut")

    return lambda: monkeypatch.setattr(Snapshot, "publish", publish_and_crash)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_results_match_sql_after_restarts_and_micro_batch_replay(
    spark, tmp_path, awkward, crash_after_next_publication, name
):
    """Each file holds a random third of the lines, so corrections often arrive before the original records."""
    static_tables = {
        table_name: stored_rows(awkward, table_name)
        for table_name in ("fact_sales", "dim_products")
    }
    lines = stored_rows(awkward, "invoice_lines")
    location = str(tmp_path / "stream")
    data_dir = write_dataset(
        tmp_path / "data", invoice_lines=lines[0::3], **static_tables
    )
    run_query = getattr(queries, name)
    assert_matches_sql(run_query(spark, data_dir, location), statement(name), data_dir)

    write_file(
        f"{data_dir}/invoice_lines.parquet/second.parquet", "invoice_lines", lines[1::3]
    )
    crash_after_next_publication()
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_query(spark, data_dir, location)

    write_file(
        f"{data_dir}/invoice_lines.parquet/third.parquet", "invoice_lines", lines[2::3]
    )
    assert_matches_sql(run_query(spark, data_dir, location), statement(name), data_dir)

    if name == "stream_validation_counts":
        rejected_df = with_loadable_flag(
            read_lines(spark, data_dir), PERIOD_RULES
        ).filter("NOT loadable")
        quarantined_ids = [
            (int(row["line_id"]),)
            for row in read_saved_csv_rows(location, "quarantine")
        ]
        assert sorted(quarantined_ids) == sorted(rows(rejected_df, "line_id"))


def test_running_stream_processes_files_on_arrival(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    location = str(tmp_path / "stream")
    landing_dir.mkdir()
    query = start_daily_revenue_stream(
        stream_feed(spark, str(landing_dir)),
        location,
        PERIOD_RULES,
        interval="100 milliseconds",
    )
    try:
        for line_id, revenue in [(1, 200.0), (2, 150.0)]:
            upload_path = write_file(
                tmp_path / "upload", "invoice_lines", [line(line_id, revenue=revenue)]
            )
            Path(upload_path).rename(landing_dir / f"{line_id}.parquet")
            query.processAllAvailable()
            assert rows(
                daily_revenue(spark, location), "sale_count", "total_orders", "revenue"
            ) == [(1, 1, revenue)]
    finally:
        query.stop()


def test_late_csv_file_is_ordered_by_mtime_and_modified_file_is_detected(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    location = str(tmp_path / "warehouse")
    Warehouse.empty(spark, location).publish()
    landing_dir.mkdir()
    for path in reversed(
        [
            drop(tmp_path / "outbox", "b.csv", INITIAL_BATCH),
            drop(tmp_path / "outbox", "a.csv", CORRECTION),
        ]
    ):
        Path(path).rename(landing_dir / Path(path).name)
        watch_folder(
            spark, str(landing_dir), location, PERIOD_RULES, FeedFormat.CSV
        ).awaitTermination()
    sales_df = Warehouse.open(spark, location).table(SALES)
    assert (CORRECTED_SALE_ID, 5, 100) in rows(
        sales_df, "sale_id", "quantity_ordered", "unit_price"
    )

    assert find_modified_files(
        Warehouse.open(spark, location), str(landing_dir)
    ).isEmpty()
    (landing_dir / "a.csv").touch()
    assert rows(
        find_modified_files(Warehouse.open(spark, location), str(landing_dir))
    ) == [(f"file:{landing_dir}/a.csv",)]


def test_cohort_micro_batch_reads_only_affected_state_buckets(spark, tmp_path):
    historical_sales = [sale(i, customer_id=i) for i in (12345, *range(20))]
    data_dir = write_dataset(tmp_path / "data", fact_sales=historical_sales)
    location = tmp_path / "stream"
    queries.stream_cohort_activity(spark, data_dir, str(location))
    for file in location.rglob("bucket=*/*.parquet"):
        if "12345" not in pq.read_table(file)["customer_id"].to_pylist():
            # Corrupt the other buckets so that the micro-batch fails if it reads them.
            file.write_bytes(b"unreadable")
    write_file(
        f"{data_dir}/invoice_lines.parquet/late.parquet", "invoice_lines", [line(1)]
    )
    result_df = queries.stream_cohort_activity(spark, data_dir, str(location))
    assert rows(result_df) == [("2023-01", 0, 21, 21), ("2023-01", 24, 21, 1)]


def test_compaction_removes_superseded_lines_from_ledger(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.editions.MAX_FOLDERS_PER_PART", 2)
    data_dir = write_dataset(tmp_path / "data")
    location = str(tmp_path / "stream")
    for line_id in (1, 2, 3):
        correction = line(line_id, revenue=line_id)
        write_file(
            f"{data_dir}/invoice_lines.parquet/{line_id}.parquet",
            "invoice_lines",
            [correction],
        )
        assert rows(
            queries.stream_daily_revenue(spark, data_dir, location), "revenue"
        ) == [(line_id,)]
    assert rows(
        Snapshot(spark, f"{location}/daily_revenue").scan("ledger", "line_id bigint")
    ) == [(2,), (3,)]


def test_watched_csv_files_are_ingested_once_without_double_counting_revenue(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    location = str(tmp_path / "warehouse")
    Warehouse.empty(spark, location).publish()

    def ingest_and_get_gross_revenue():
        watch_folder(
            spark, str(landing_dir), location, PERIOD_RULES, FeedFormat.CSV
        ).awaitTermination()
        (overview,) = read_saved_csv_rows(location, "reports", "sales_overview")
        return overview["gross_revenue"]

    drop(landing_dir, "monday.csv", INITIAL_BATCH)
    drop(landing_dir, "upload.csv.tmp", CORRECTION)
    assert ingest_and_get_gross_revenue() == "612.50"
    drop(landing_dir, "monday again.csv", INITIAL_BATCH)
    drop(landing_dir, "correction.csv", CORRECTION)
    assert ingest_and_get_gross_revenue() == "1012.50"

    snapshot_version = Warehouse.open(spark, location).number
    assert ingest_and_get_gross_revenue() == "1012.50"
    warehouse = Warehouse.open(spark, location)
    assert warehouse.number == snapshot_version
    assert (CORRECTED_SALE_ID, 5) in rows(
        warehouse.table(SALES), "sale_id", "quantity_ordered"
    )
    files_with_rejects = {
        Path(row["file_name"]).name
        for row in read_saved_csv_rows(location, "quarantine")
    }
    assert files_with_rejects == {"monday.csv", "monday again.csv"}


def test_same_named_files_in_different_folders_use_their_own_headers(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    Warehouse.empty(spark, location).publish()
    drop(tmp_path / "landing" / "north", "export.csv", CORRECTION)
    drop(
        tmp_path / "landing" / "south",
        "export.csv",
        "9,2" + CORRECTION,
        "TillNo," + HEADER,
    )
    watch_folder(
        spark, str(tmp_path / "landing"), location, PERIOD_RULES, FeedFormat.CSV
    ).awaitTermination()
    assert rows(Warehouse.open(spark, location).table(SALES), "order_id") == [
        ("1001",),
        ("21001",),
    ]


def test_late_file_does_not_overwrite_earlier_rejects_from_same_batch(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    Warehouse.empty(spark, location).publish()
    for line_id in (1, 2):
        write_file(
            tmp_path / "landing" / f"{line_id}.parquet",
            "invoice_lines",
            [line(line_id, quantity=0.0)],
        )
        watch_folder(
            spark, str(tmp_path / "landing"), location, PERIOD_RULES
        ).awaitTermination()
    assert [row["line_id"] for row in read_saved_csv_rows(location, "quarantine")] == [
        "1",
        "2",
    ]
