"""Helpers for building small test tables and comparing results with DuckDB. All names and contacts are fictional."""

import csv
import math
from datetime import date, datetime
from decimal import Decimal
from hashlib import md5
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.dataset import SCHEMAS
from tillhouse.sources.files import REPLACED_DIR
from tillhouse.sources.warehouse import Warehouse

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sale_id(order_id, product_id, day):
    return md5(f"{order_id}_{product_id}_{day}".encode()).hexdigest()[:16]


def line(line_id, day=date(2025, 1, 15), **overrides):
    """Build a valid invoice line record with optional field overrides."""
    return {
        "line_id": line_id,
        "batch_no": 1,
        "received_at": datetime(2025, 6, 1, 12),
        "invoice_no": "1001",
        "stock_code": "501",
        "description": "Mouse",
        "quantity": 2.0,
        "unit_price": 100.0,
        "customer_id": "12345",
        "country": "India",
        "product_category": "Accessories",
        "region": "North",
        "sale_year": day.year,
        "sale_month": day.month,
        "sale_day": day.day,
        "sale_hour": 10,
        "order_type": "Online",
        "payment_mode": "Upi",
        "discount": 10.0,
        "revenue": 200.0,
    } | overrides


def sale(
    order_id,
    product_id="501",
    day=date(2023, 1, 15),
    customer_id="7",
    amount="10.00",
    **overrides,
):
    """Build a sales fact record with optional field overrides."""
    return {
        "sale_id": sale_id(order_id, product_id, day),
        "customer_id": str(customer_id),
        "product_id": str(product_id),
        "shipping_id": "SHIP_NORTH_INDIA",
        "payment_id": "PAY_UPI_INDIA",
        "sale_date": day,
        "order_id": str(order_id),
        "quantity_ordered": 1,
        "unit_price": Decimal(amount),
        "discount_amount": Decimal("0.00"),
        "total_tax": Decimal("0.50"),
        "total_sale_amount": Decimal(amount),
        "shipping_delay_days": 0,
    } | overrides


def to_arrow_schema(schema):
    return pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    )


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def table(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    fields = to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from dicts using the declared schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_dataset(data_dir, files=1, **tables):
    """Write a dataset, splitting each table round-robin across ``files`` Parquet files. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(files):
            write_file(
                Path(data_dir, f"{name}.parquet", f"{part}.parquet"),
                name,
                tables.get(name, [])[part::files],
            )
    return str(data_dir)


def rows(result, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    )


def sort_rows(tuples):
    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)


def collect_warehouse_rows(spark, location):
    """Collect all rows of the warehouse published at ``location``, keyed by table name."""
    return {
        name: rows(df) for name, df in Warehouse.open(spark, location).tables().items()
    }


def read_saved_csv_rows(*path_parts):
    """Read all CSV part files under a directory in path order with Python's csv module, skipping replaced files."""
    records = []
    for path in sorted(
        path
        for path in Path(*path_parts).rglob("part-*.csv")
        if REPLACED_DIR not in path.parts
    ):
        with path.open(encoding="utf-8", newline="") as file:
            records.extend(csv.DictReader(file))
    return records


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(result, sql, data_dir):
    """Assert that the schema and rows match the DuckDB query. Doubles use a tolerance because summation order varies."""
    with connect_duckdb(data_dir) as connection:
        expected = sort_rows(connection.execute(sql).fetchall())
        duckdb_types = [
            (name, str(dtype).lower()) for name, dtype, *_ in connection.description
        ]
    assert result.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    actual = rows(result)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert not mismatches[:2]
    assert len(actual) == len(expected)


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
