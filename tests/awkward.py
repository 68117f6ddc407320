"""A small edge-case dataset that satisfies only the declared key and not-null constraints.

All data, including the deliberately corrupted text, is synthetic.
"""

import csv
import io
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import line, sale, write_dataset
from tillhouse.schemas import RAW_COLUMNS

DATES = [
    date(2020, 1, 1),
    date(2022, 12, 31),
    date(2023, 1, 31),
    date(2023, 2, 1),
    date(2024, 2, 29),
    date(2025, 6, 30),
]
IDS = [
    None,
    "",
    "007",
    "3.0",
    "2.9",
    "0",
    "4.",
    ".5",
    "-1",
    " 2",
    "2\n",
    "٣",
    "A1",
    "9" * 18,
    "9" * 19,
    "1e2",
]
TEXTS = [
    None,
    "",
    " ",
    "\tIndia\xa0",
    "n/a",
    "NONE",
    'say "hi", ok',
    '"',
    "a\\",
    "two\nlines",
    "dos\r\nline",
    "cr\ronly",
    "t-shirt",
    "men's 4k",
    "a_ b",
    "ßeta straße",
    "ß" * 20,
    "提灯 🎁",
    "🎁" * 100,
    "x" * 101,
    "y" * 256,
    "#note",
]
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.0,
    0.004,
    0.005,
    -0.004,
    -0.005,
    0.1,
    0.3,
    0.99,
    1.005,
    2.5,
    99_999_999.994,
    99_999_999.995,
    -99_999_999.995,
    2.0**31 - 0.5,
    2.0**31,
    1e-7,
]
INTEGERS = [
    None,
    -1,
    0,
    2,
    13,
    24,
    29,
    30,
    31,
    999,
    2019,
    2024,
    2026,
    10_000,
    2**31 - 1,
    -(2**31),
]
POS_TIMESTAMPS = [
    None,
    "",
    "2024-02-29 23:59:59",
    "2023-02-29 10:00:00",
    "2020-01-01 24:00:00",
    "2020-01-01",
    "2020-1-1 00:00:00",
    " 2020-01-01 00:00:00",
    "0999-01-01 00:00:00",
    "1582-10-10 02:30:00",
    "2024-03-10 02:30:00",
    "2020-01-01 00:00:60",
]
CSV_FIELD_VALUES = [
    "NA",
    "null",
    "two",
    "12,50",
    "1e2",
    "+3",
    "-.5",
    "7.",
    "1e999",
    "0x1F",
    "1d",
    "Infinity",
    "3000000000",
]


def write_edge_case_dataset(output_dir, seed=1):
    rng = Random(seed)
    facts = _facts(rng)
    customers = [_make_customer(rng, customer_id) for customer_id in range(1, 11)]
    products = [_make_product(rng, product_id) for product_id in range(1, 15)]
    return write_dataset(
        output_dir,
        files=3,
        invoice_lines=_make_invoice_lines(rng, 900),
        landed_csv_rows=_make_landed_csv_rows(rng),
        fact_sales=facts,
        dim_customers=customers,
        dim_products=products,
        dim_shipping=[
            _make_shipping_route(rng, key)
            for key in ("SHIP_NORTH_INDIA", "SHIP_NORTH_INDIA ", "SHIP_WEST_UK", "x")
        ],
        dim_payments=[
            _make_payment(rng, key)
            for key in ("PAY_UPI_INDIA", "PAY_CARD_USA", "pay_card_usa", "")
        ],
        dim_dates=[
            _make_date_row(day)
            for day in (
                *DATES[1:3],
                DATES[3] + timedelta(1),
                DATES[3] + timedelta(2),
                DATES[4],
            )
        ],
        staged_facts=_make_staged_rows(rng, facts + _facts(rng)),
        staged_customers=_make_staged_rows(
            rng, [_make_customer(rng, customer_id) for customer_id in range(6, 16)]
        ),
        staged_products=_make_staged_rows(
            rng, [_make_product(rng, product_id) for product_id in range(9, 19)]
        ),
    )


def _make_invoice_lines(rng, count):
    """Generate invoice lines with frequent duplicate sale keys and a batch order independent of ``line_id``."""
    invoice_lines = []
    for line_id in rng.sample(range(-50, 10**12), count):
        if invoice_lines and rng.random() < 0.1:
            row = dict(rng.choice(invoice_lines))
        else:
            row = line(
                line_id,
                rng.choice(DATES),
                invoice_no=str(rng.randint(1, 9)),
                stock_code=rng.choice(
                    ["1", "2", "03", "3", "16", "123456789012345678"]
                ),
                customer_id=str(rng.randint(1, 14)),
                description=rng.choice(["Mouse", "mouse pro", "Cable"]),
                product_category=rng.choice(["TV", "tv", "Décor", " toys"]),
                country=rng.choice(["India", "india", "USA", "Usa", "UK"]),
                region=rng.choice(["North", "NORTH", "West"]),
                payment_mode=rng.choice(["Upi", "UPI", "Card", "Cash"]),
                order_type=rng.choice(["Online", "online", "Phone"]),
                return_flag=rng.choice(["Yes", "No", "no", None]),
                invoice_date=rng.choice(POS_TIMESTAMPS),
                quantity=rng.choice([1.0, 2.0, 2.9]),
                unit_price=rng.choice([9.99, 10.0, 10.005] * 9 + [0.1, 45.0, 999.0]),
                discount=rng.choice([0.0, 1.115]),
                revenue=rng.choice([10.0, 20.0, rng.randint(1, 9999) / 100]),
            )
            for name, data_type, _ in rng.sample(RAW_COLUMNS, rng.choice([0, 1, 1, 2])):
                is_id = name in ("invoice_no", "stock_code", "customer_id")
                row[name] = rng.choice(
                    IDS
                    if is_id
                    else {"string": TEXTS, "double": AMOUNTS, "int": INTEGERS}[
                        data_type
                    ]
                )
        received_at = datetime(2023, 1, 31, 23) + timedelta(
            hours=rng.choice([0, 2, 9000])
        )
        invoice_lines.append(
            row
            | {
                "line_id": line_id,
                "batch_no": rng.choice([-2, 0, 3, 40]),
                "received_at": received_at,
            }
        )
    return [
        *invoice_lines,
        line(-99, batch_no=7, quantity=None),
        line(-98, date(2021, 5, 5), batch_no=50),
    ]


def _make_landed_csv_rows(rng):
    """Generate interleaved rows from several CSV files.

    Covers reordered, missing and duplicate columns, malformed records, and exact and near-duplicate files.
    """

    def format_csv_record(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    files = {}
    for name in ("a.csv", "b é=%.csv", "c.csv.tmp", "d.CSV", "e.csv", "f.csv"):
        columns = rng.sample(RAW_COLUMNS, 18 if name == "f.csv" else 20)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        files[name] = [
            format_csv_record(
                [*(column.header for column in columns), "Quantity", 'Till, "No"'],
                quoting,
            )
        ]
        for row in _make_invoice_lines(rng, 60):
            fields = [*(row.get(column.name) for column in columns), 77, 5]
            if rng.random() < 0.3:
                fields[rng.randrange(len(columns))] = rng.choice(CSV_FIELD_VALUES)
            fields = rng.choice(
                [fields] * 12 + [fields[:-1], fields[:5], [*fields, ""], []]
            )
            files[name].append(format_csv_record(fields, quoting))
    header, *records = files["a.csv"]
    files |= {
        "again.csv": [header, *records],
        "reversed.csv": [header, *records[::-1]],
        "blank.csv": ["", "", "x"],
    }
    files |= {"closed.csv": [header], "closed again.csv.tmp": [header]}

    file_order = [name for name, texts in files.items() for _ in texts]
    rng.shuffle(file_order)
    return [
        {"row_id": 7 * i - 20, "file_name": name, "row_text": files[name].pop(0)}
        for i, name in enumerate(file_order)
    ]


def _facts(rng):
    """Generate sales facts with orphaned foreign keys, refunds, and sale IDs that do not match ``sale_date``."""
    facts_by_id = {}
    for _ in range(220):
        row = sale(
            rng.randint(1, 30),
            rng.randint(1, 17),
            rng.choice(DATES[1:5]),
            customer_id=rng.choice([1, 1, 1, "", *range(2, 15)]),
            amount=rng.choice(
                [
                    "10.00",
                    "10.10",
                    "0.00",
                    "-10.00",
                    "99999999.99",
                    f"{rng.randint(1, 999)}e-2",
                ]
            ),
            quantity_ordered=rng.choice([1, 2, 0, -1, 2**31 - 1]),
            discount_amount=Decimal(rng.choice(["0.00", "1.25", "-0.01"])),
            shipping_id=rng.choice(
                ["SHIP_NORTH_INDIA", "SHIP_NORTH_INDIA ", "SHIP_WEST_UK", "nowhere"]
            ),
            payment_id=rng.choice(["PAY_UPI_INDIA", "PAY_CARD_USA", "", "nothing"]),
            shipping_delay_days=rng.choice([0, 0, 1, 4, -1, 30]),
        )
        if rng.random() < 0.15:
            row["sale_date"] = rng.choice(
                [date(2019, 12, 31), date(2021, 7, 4), date(2025, 7, 1)]
            )
        facts_by_id[row["sale_id"]] = row
    return list(facts_by_id.values())


def _random_text(rng):
    return rng.choice(TEXTS[1:])


def _make_customer(rng, customer_id):
    return {
        "customer_id": str(customer_id),
        "first_name": _random_text(rng),
        "last_name": "Example",
        "email": f"buyer{customer_id}@shop.example",
        "phone": rng.choice([None, "+0-555-0100"]),
        "country": rng.choice(["India", "india", "", _random_text(rng)]),
        "region": rng.choice(["North", "North ", 'a,"b"\n']),
        "created_at": rng.choice([None, datetime(2022, 1, 2, 3, 4, 5, 678901)]),
    }


def _make_product(rng, product_id):
    return {
        "product_id": str(product_id),
        "product_name": _random_text(rng),
        "category": "TV" if product_id > 3 else _random_text(rng),
        "brand": rng.choice(["Acme", "acme", ""]),
        "original_price": Decimal(rng.choice(["0.00", "9.99", "-1.00"])),
        "inventory_stock": rng.choice([0, 5, 5, -1]),
    }


def _make_shipping_route(rng, shipping_id):
    return {
        "shipping_id": shipping_id,
        "shipping_carrier": rng.choice(["Post", "post"]),
        "shipping_service_level": _random_text(rng),
        "warehouse_location": "WH_Old",
    }


def _make_payment(rng, payment_id):
    provider = None if payment_id.startswith("PAY") else ""
    return {
        "payment_id": payment_id,
        "payment_method": "Card",
        "card_provider": provider,
        "billing_country": _random_text(rng),
    }


def _make_date_row(day):
    labels = {"day_suffix": "first!", "day_name": "Mon", "month_name": "Jan"}
    numeric_columns = (
        "day_of_week",
        "day_of_month",
        "day_of_year",
        "week_of_year",
        "month_actual",
        "quarter_actual",
    )
    return (
        {"date_actual": day, "epoch": 0, "year_actual": day.year - 3}
        | labels
        | dict.fromkeys(numeric_columns, day.day)
    )


def _make_staged_rows(rng, source_rows):
    """Sample staging rows from ``source_rows`` with replacement, corrupting one value in about half of them."""
    edge_values_by_type = {str: TEXTS, float: [*AMOUNTS, 1e30, -1e30], int: INTEGERS}
    staged_rows = []
    for row_id in rng.sample(range(10**6), 2 * len(source_rows)):
        source_row = rng.choice(source_rows)
        row = {
            name: float(value) if isinstance(value, Decimal) else value
            for name, value in source_row.items()
        }
        if rng.random() < 0.5:
            name = rng.choice(list(row))
            row[name] = rng.choice(edge_values_by_type.get(type(row[name]), [None]))
        staged_rows.append(row | {"row_id": row_id})
    return staged_rows
