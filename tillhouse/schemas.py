"""Schema definitions for the raw feeds and the six warehouse tables.

Parquet does not enforce constraints, so they are declared once here and shared by the loads,
audits and exports.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"


class RawColumn(NamedTuple):
    """An invoice line column and its header name in a point-of-sale export."""

    name: str
    type: str
    header: str


RAW_COLUMNS = (
    RawColumn("invoice_no", "string", "InvoiceNo"),
    RawColumn("stock_code", "string", "StockCode"),
    RawColumn("description", "string", "Description"),
    RawColumn("quantity", "double", "Quantity"),
    RawColumn("invoice_date", "string", "InvoiceDate"),
    RawColumn("unit_price", "double", "UnitPrice"),
    RawColumn("customer_id", "string", "CustomerID"),
    RawColumn("country", "string", "Country"),
    RawColumn("product_category", "string", "ProductCategory"),
    RawColumn("region", "string", "Region"),
    RawColumn("sale_year", "int", "Year"),
    RawColumn("sale_month", "int", "Month"),
    RawColumn("sale_day", "int", "Day"),
    RawColumn("sale_hour", "int", "Hour"),
    RawColumn("weekday", "string", "Weekday"),
    RawColumn("order_type", "string", "OrderType"),
    RawColumn("payment_mode", "string", "PaymentMode"),
    RawColumn("discount", "double", "Discount"),
    RawColumn("revenue", "double", "Revenue"),
    RawColumn("return_flag", "string", "ReturnFlag"),
)
RAW_COLUMN_NAMES = tuple(column.name for column in RAW_COLUMNS)
RAW_NUMERIC_COLUMNS = tuple(
    column.name for column in RAW_COLUMNS if column.type != "string"
)
RAW_AMOUNT_COLUMNS = tuple(
    column.name for column in RAW_COLUMNS if column.type == "double"
)
RAW_ID_COLUMNS = ("invoice_no", "stock_code", "customer_id")
IGNORED_BY_LOADS = ("invoice_date", "weekday", "return_flag")


@dataclass(frozen=True)
class Field:
    """A warehouse column. ``check`` is a SQL check constraint without the leading column name."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    check: str | None = None
    default: int | None = None


def to_ddl(columns: Iterable[RawColumn | Field]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"{column.name} {column.type}" for column in columns)


@dataclass(frozen=True)
class Table:
    """A warehouse table whose first field is the primary key.

    ``overwritten`` lists the columns that an upsert updates in an existing row.
    """

    name: str
    fields: tuple[Field, ...]
    overwritten: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def preserved(self) -> list[str]:
        """The non-key columns that are set on insert and never updated."""
        return [name for name in self.columns[1:] if name not in self.overwritten]

    @property
    def schema(self) -> str:
        return to_ddl(self.fields)

    @property
    def staged_schema(self) -> str:
        """The staging schema for this table, with a row ID and unrounded monetary amounts."""
        return "row_id bigint, " + self.schema.replace(MONEY_TYPE, "double")

    def max_length(self, name: str) -> int | None:
        """Return the maximum allowed length of a string column, in characters."""
        return self.fields[self.columns.index(name)].max_length


CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_id", "string", 50),
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("email", "string", 150),
        Field("phone", "string", 50, required=False),
        Field("country", "string", 100),
        Field("region", "string", 50),
        Field("created_at", "timestamp_ntz", required=False),
    ),
    overwritten=("country", "region"),
)
PRODUCTS = Table(
    "dim_products",
    (
        Field("product_id", "string", 50),
        Field("product_name", "string", 255),
        Field("category", "string", 100),
        Field("brand", "string", 100),
        Field("original_price", MONEY_TYPE, check=">= 0"),
        Field("inventory_stock", "int", check=">= 0"),
    ),
    overwritten=("product_name", "category", "original_price"),
)
SHIPPING = Table(
    "dim_shipping",
    (
        Field("shipping_id", "string", 50),
        Field("shipping_carrier", "string", 100),
        Field("shipping_service_level", "string", 50),
        Field("warehouse_location", "string", 100),
    ),
    overwritten=("shipping_carrier", "shipping_service_level", "warehouse_location"),
)
PAYMENTS = Table(
    "dim_payments",
    (
        Field("payment_id", "string", 50),
        Field("payment_method", "string", 50),
        Field("card_provider", "string", 50, required=False),
        Field("billing_country", "string", 100),
    ),
    overwritten=("payment_method", "card_provider", "billing_country"),
)
DATES = Table(
    "dim_dates",
    (
        Field("date_actual", "date"),
        Field("epoch", "bigint"),
        Field("day_suffix", "string", 5),
        Field("day_of_week", "int", check="BETWEEN 1 AND 7"),
        Field("day_name", "string", 20),
        Field("day_of_month", "int", check="BETWEEN 1 AND 31"),
        Field("day_of_year", "int", check="BETWEEN 1 AND 366"),
        Field("week_of_year", "int", check="BETWEEN 1 AND 53"),
        Field("month_actual", "int", check="BETWEEN 1 AND 12"),
        Field("month_name", "string", 20),
        Field("quarter_actual", "int", check="BETWEEN 1 AND 4"),
        Field("year_actual", "int", check=">= 2020"),
    ),
)
SALES = Table(
    "fact_sales",
    (
        Field("sale_id", "string", 50),
        Field("customer_id", "string", 50),
        Field("product_id", "string", 50),
        Field("shipping_id", "string", 50),
        Field("payment_id", "string", 50),
        Field("sale_date", "date"),
        Field("order_id", "string", 50),
        Field("quantity_ordered", "int", check="> 0"),
        Field("unit_price", MONEY_TYPE, check="> 0"),
        Field("discount_amount", MONEY_TYPE, check=">= 0", default=0),
        Field("total_tax", MONEY_TYPE, check=">= 0", default=0),
        Field("total_sale_amount", MONEY_TYPE, check="> 0"),
        Field("shipping_delay_days", "int", check=">= 0", default=0),
    ),
    overwritten=("quantity_ordered", "total_sale_amount"),
)

# Maps each foreign key in the sales fact table to its dimension.
FOREIGN_KEYS = {
    "customer_id": CUSTOMERS,
    "product_id": PRODUCTS,
    "shipping_id": SHIPPING,
    "payment_id": PAYMENTS,
    "sale_date": DATES,
}
DIMENSIONS = tuple(FOREIGN_KEYS.values())
STAR_TABLES = (*DIMENSIONS, SALES)

# The natural key of a sale.
SALE_KEY = ("order_id", "product_id", "sale_date")

STORED_TABLES = {table.name: table for table in STAR_TABLES}
STAGED_TABLES = {
    "staged_customers": CUSTOMERS,
    "staged_products": PRODUCTS,
    "staged_facts": SALES,
}
ALL_TABLES = STORED_TABLES | STAGED_TABLES

LINES_SCHEMA = "line_id bigint, batch_no int, received_at timestamp_ntz, " + to_ddl(
    RAW_COLUMNS
)
CLEANED_COLUMNS = (
    Field("line_id", "bigint"),
    *(column for column in RAW_COLUMNS if column.name != "invoice_date"),
    Field("calculated_revenue", "double"),
)
LANDED_ROWS_SCHEMA = "row_id bigint, file_name string, row_text string"
