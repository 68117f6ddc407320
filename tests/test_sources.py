"""Tests for reading POS exports and writing CSV, quarantine output, snapshots and databases."""

import csv
import io
import math
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward import TEXTS
from tests.support import (
    make_table_df,
    rows,
    sale,
    read_saved_csv_rows,
    table,
    write_dataset,
)
from tests.till_exports import drop
from tillhouse.reports.queries import dashboard_extract
from tillhouse.schemas import RAW_COLUMN_NAMES, SALES
from tillhouse.sources import editions, records
from tillhouse.sources.csv_files import save_csv
from tillhouse.sources.editions import Snapshot
from tillhouse.sources.feeds import FeedFormat, read_feed
from tillhouse.sources.landing import parse_records
from tillhouse.sources.queries import csv_scan


def test_pos_exports_map_columns_by_header_and_preserve_arrival_order(spark, tmp_path):
    drop(
        tmp_path,
        "z.csv",
        '1,"a ""b"",\nc\\",10.0\n\n2,NA\n3,x,two,\n',
        "InvoiceNo,Description,Hour\n",
    )
    drop(
        tmp_path, "a.csv", "7,9,004\r\n", "\N{BYTE ORDER MARK}Hour,TillNo,InvoiceNo\r\n"
    )
    drop(tmp_path, "m.csv", '"5,6"\n', "InvoiceNo\n")
    drop(tmp_path, "b.csv.tmp", "8\n", "InvoiceNo\n")
    lines_df = read_feed(spark, str(tmp_path), FeedFormat.CSV).orderBy(
        "batch_no", "line_id"
    )
    assert lines_df.selectExpr(
        "right(file_name, 5)", "malformed", "invoice_no", "description", "sale_hour"
    ).collect() == [
        ("z.csv", False, "1", 'a "b",\nc\\', 10),
        ("z.csv", False, "2", None, None),
        ("z.csv", True, None, None, None),
        ("a.csv", False, "004", None, 7),
        ("m.csv", False, "5,6", None, None),
    ]


def test_int_columns_truncate_fractions_and_parse_invalid_values_as_null(spark):
    raw_values = [
        "10.9",
        "-.5e1",
        "+7.",
        "3000000000",
        "1e999",
        "two",
        '"12,50"',
        "0x10",
        "1d",
        "Infinity",
        '""',
        "٣",
    ]
    landed_rows = [
        {"row_id": row_id, "file_name": "a.csv", "row_text": text}
        for row_id, text in enumerate(["Hour", *raw_values])
    ]
    parsed_df = parse_records(make_table_df(spark, "landed_csv_rows", landed_rows))
    assert [hour for _, hour in sorted(rows(parsed_df, "row_id", "sale_hour"))] == [
        10,
        -5,
        7,
        *[None] * 9,
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    path = drop(
        tmp_path,
        "large.csv",
        "".join(f"{invoice_no},1\n" for invoice_no in range(8000)),
        "InvoiceNo,Hour\n",
    )
    assert FeedFormat.CSV.scan(spark.read, path).select("split").distinct().count() > 10
    lines_df = read_feed(spark, path, FeedFormat.CSV).orderBy("line_id")
    assert [
        int(row.invoice_no) for row in lines_df.select("invoice_no").collect()
    ] == list(range(8000))


def test_quoted_line_breaks_are_preserved_across_input_splits(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    monkeypatch.setattr(records, "BLOCK_LINES", 7)
    rng, buffer = Random(8), io.StringIO()
    fields = [
        "".join(rng.choices('a,"\n\n\r灯', k=rng.randint(1, 7))) for _ in range(6000)
    ]
    expected = list(zip(fields[::2], fields[1::2]))
    csv.writer(buffer).writerows(expected)
    path = drop(tmp_path, "large.csv", buffer.getvalue(), "Description,Country\r\n")
    assert FeedFormat.CSV.scan(spark.read, path).select("split").distinct().count() > 10
    assert (
        read_feed(spark, path, FeedFormat.CSV)
        .orderBy("line_id")
        .select("description", "country")
        .collect()
        == expected
    )


def test_csv_files_and_landed_rows_parse_identically(spark, tmp_path, samples):
    source_path = f"{samples}/sf0.01/landed_csv_rows.parquet"
    records_by_file = {}
    for row in pq.read_table(source_path).sort_by("row_id").to_pylist():
        records_by_file.setdefault(row["file_name"], []).append(row["row_text"])
    for file_name, file_records in records_by_file.items():
        drop(tmp_path, file_name, "\r\n".join(file_records), header="")

    def collect_in_file_order(lines_df):
        sorted_df = lines_df.orderBy("file_name", "line_id")
        return sorted_df.selectExpr(
            "substring_index(file_name, '/', -1)", "row_text", *RAW_COLUMN_NAMES
        ).collect()

    assert collect_in_file_order(
        read_feed(spark, str(tmp_path), FeedFormat.CSV)
    ) == collect_in_file_order(read_feed(spark, source_path, FeedFormat.LANDED_ROWS))


def test_failed_save_preserves_previous_output(spark, tmp_path):
    save_csv(spark.range(1), str(tmp_path), "report")
    with pytest.raises(Exception, match="disk full"):
        save_csv(
            spark.range(1).selectExpr("string(raise_error('disk full')) AS id"),
            str(tmp_path),
            "report",
        )
    assert read_saved_csv_rows(tmp_path) == [{"id": "0"}]


def test_csv_scan_fails_fast_on_missing_input(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        csv_scan(spark, str(tmp_path))


def test_saved_csv_round_trips_in_spark_and_in_other_readers(spark, tmp_path):
    rng = Random(4)
    texts = [
        *TEXTS,
        *(
            "".join(rng.choices('a ,"\n\r\t\\#\0灯', k=rng.randint(1, 6)))
            for _ in range(3000)
        ),
    ]
    original_df = table(
        spark,
        "first string, n int, last string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    save_csv(original_df.limit(5), str(tmp_path), "texts")
    assert rows(save_csv(original_df, str(tmp_path), "texts")) == rows(original_df)
    actual = {
        int(row["n"]): (row["first"], row["last"])
        for row in read_saved_csv_rows(tmp_path)
    }
    assert actual == {n: (text or "", text or "") for n, text in enumerate(texts)}


def test_extract_overwrites_only_previous_extract(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for order_id in (1, 2):
        data_dir = write_dataset(
            tmp_path / f"data{order_id}", fact_sales=[sale(order_id)]
        )
        assert rows(
            dashboard_extract(spark, data_dir, str(tmp_path)), "order_id", "country"
        ) == [(str(order_id), None)]
    assert (tmp_path / "notes.txt").exists()


def test_snapshot_is_visible_only_after_publish(spark, tmp_path):
    writer = Snapshot(spark, str(tmp_path))
    concurrent_writer = Snapshot(spark, str(tmp_path))
    writer.write("numbers", spark.range(3))
    concurrent_writer.write("numbers", spark.range(9))
    assert Snapshot(spark, str(tmp_path)).scan("numbers", "id bigint").count() == 0
    writer.publish()
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()
    assert Snapshot(spark, str(tmp_path)).scan("numbers", "id bigint").count() == 3


def test_only_replaced_folders_are_obsolete(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    sales_df = make_table_df(spark, SALES.name, [sale(1)])
    for _ in range(2):
        snapshot.write("numbers", spark.range(3))
        snapshot.write_parts(SALES.name, sales_df)
        snapshot.publish()
    snapshot.write("numbers", spark.range(1))
    replaced, _current, _unpublished = sorted(
        (tmp_path / "tables" / "numbers").iterdir()
    )
    assert Snapshot(spark, str(tmp_path)).obsolete_folders() == [str(replaced)]


def test_month_partition_is_compacted_when_folder_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(editions, "MAX_FOLDERS_PER_PART", 2)
    snapshot = Snapshot(spark, str(tmp_path))
    folder_counts = []
    for order_id in range(4):
        snapshot.write_parts(
            SALES.name,
            make_table_df(spark, SALES.name, [sale(order_id, day=date(2023, 5, 1))]),
        )
        folder_counts.append(
            len(
                {
                    Path(file).parent
                    for file in snapshot.scan(SALES.name, SALES.schema).inputFiles()
                }
            )
        )
    assert folder_counts == [1, 2, 1, 2]
    assert rows(snapshot.scan(SALES.name, SALES.schema, [202305]), "order_id") == [
        ("0",),
        ("1",),
        ("2",),
        ("3",),
    ]


def read_table_metadata(spark, database, metadata_method, table_def, *columns):
    """Return the selected columns of a table's JDBC metadata, with values lowercased."""
    with database.connect(spark) as connection:
        patterns = [None] * (metadata_method == "getColumns")
        metadata_rows = []
        result_set = getattr(connection.getMetaData(), metadata_method)(
            None, None, table_def.name.upper(), *patterns
        )
        while result_set.next():
            metadata_rows.append(
                tuple(result_set.getString(column).lower() for column in columns)
            )
        return metadata_rows
