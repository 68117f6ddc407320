"""Test dataset queries on small inputs against manually calculated results. All names are fictional."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import sort_rows, line, rows, sale, sale_id, write_dataset
from tests.till_exports import CORRECTION, HEADER
from tillhouse.catalog import get_dataset_queries

JAN, FEB, MAR, APR, NEXT_JAN = *(date(2023, month, 1) for month in (1, 2, 3, 4)), date(
    2024, 1, 1
)
SALE_DATE = date(2025, 1, 15)


def lines(*row_overrides):
    return {
        "invoice_lines": [
            line(line_id, **overrides)
            for line_id, overrides in enumerate(row_overrides, start=1)
        ]
    }


def landed(files):
    raw_rows = [
        (name, text.strip("\n"))
        for name, file_lines in files.items()
        for text in file_lines
    ]
    records = [
        {"row_id": i, "file_name": name, "row_text": text}
        for i, (name, text) in enumerate(raw_rows)
    ]
    return {"landed_csv_rows": records}


def toys(*stocks):
    return [
        {"product_id": str(i), "category": "Toys", "inventory_stock": stock}
        for i, stock in enumerate(stocks, 1)
    ]


# Query name -> (input tables, result filter, expected rows).
CASES = {
    "csv_file_check": (
        landed(
            {
                "a.csv": [HEADER, CORRECTION, "1,2", "", f"9,{CORRECTION}"],
                "b.csv": [HEADER.replace(",Revenue", "")],
                "c.csv.tmp": [HEADER.replace(",Revenue", "")],
            }
        ),
        "true",
        [
            ("a.csv", 3, 1, 1, "", None, True),
            ("b.csv", 0, 0, 0, "Revenue", None, False),
            ("c.csv.tmp", 0, 0, 0, "Revenue", "b.csv", False),
        ],
    ),
    "csv_schema_inference": (
        landed({"a.csv": ["A,B,C", "1,2,3.5", "-4,NA,two", "9,9,9,9"]}),
        "true",
        [
            ("a.csv", 1, "A", "bigint", 0, 2, 0),
            ("a.csv", 2, "B", "double", 1, 1, 0),
            ("a.csv", 3, "C", "string", 0, 1, 1),
        ],
    ),
    "duplicate_count": (
        lines(
            {"revenue": None},
            {"revenue": math.nan},
            {"revenue": None, "invoice_date": "noon"},
            {},
        ),
        "true",
        [("all_columns", 4, 1, 1, 2), ("without_invoice_date", 4, 2, 1, 3)],
    ),
    "describe_numeric": (
        lines(*({"quantity": value} for value in (1.0, 2.0, 3.0, 10.0, math.inf))),
        "column_name = 'quantity'",
        [("quantity", 4, 4, math.sqrt(50 / 3), 1, 1.75, 2.5, 4.75, 10)],
    ),
    "label_spellings": (
        lines(*({"country": text} for text in ("USA", "Usa", " usa\t", "USA", None))),
        "column_name = 'country'",
        [("country", "Usa", 3, 4, 3, "USA")],
    ),
    "revenue_mismatches": (
        lines(*({"revenue": value} for value in (190.0, 200.0, 150.0, None))),
        "true",
        [(2, 200, 190, 10, "discount_not_subtracted"), (3, 150, 190, -40, "other")],
    ),
    "payment_revenue_share": (
        lines(
            {"payment_mode": "UPI"},
            {},
            {"payment_mode": "Card"},
            {"payment_mode": None},
        ),
        "true",
        [("Card", 200, 33.3), ("Upi", 400, 66.7)],
    ),
    "return_rates": (
        lines(*({"return_flag": flag} for flag in ("Yes", "No", "No", "yes", None))),
        "true",
        [("Accessories", "Online", 1, 2, 2, 33.33)],
    ),
    "till_time_formats": (
        lines(
            *(
                {"invoice_date": text}
                for text in ("01/02/2025 09:30", "01/15/2025 09:30", "2025-1-15", None)
            )
        ),
        "true",
        [
            (1, "MM/dd/yyyy HH:mm", 1, 1, 1, *[datetime(2025, 1, 15, 9, 30)] * 2),
            (1, "dd/MM/yyyy HH:mm", 1, 1, 0, *[datetime(2025, 2, 1, 9, 30)] * 2),
            (1, "missing", 1, 0, 0, None, None),
            (1, "unparsed", 1, 0, 0, None, None),
        ],
    ),
    "load_reconciliation": (
        lines({}, {"revenue": 1.005}, {"invoice_no": "2"}, {"revenue": -5.0})
        | {"fact_sales": [sale(1001, day=SALE_DATE)]},
        "true",
        [
            (1, "inserted", 1, 200),
            (1, "quarantined", 1, -5),
            (1, "superseded", 1, 200),
            (1, "updated", 1, 1.01),
        ],
    ),
    "late_arrivals": (
        lines(
            *(
                {"batch_no": batch, "day": date(2025, *day)}
                for batch, *day in ((1, 5, 30), (2, 5, 27), (2, 6, 1))
            )
        ),
        "true",
        [
            (1, 1, 0, 2, 2, 1, date(2025, 5, 30)),
            (2, 2, 1, 2.5, 5, 2, date(2025, 5, 27)),
        ],
    ),
    "misrouted_spellings": (
        lines(
            {"country": "Usa"},
            {"country": "Usa"},
            {"country": "USA"},
            {"country": "Peru", "payment_mode": "card "},
        ),
        "true",
        [
            ("country", "Usa", "UPS", "FedEx", 2, 400),
            ("payment_mode", "card ", "Cash_On_Delivery", "Visa", 1, 200),
        ],
    ),
    "audit_unique_keys": (
        {
            "staged_products": [
                {"row_id": row_id, "product_id": key, "brand": brand}
                for row_id, (key, brand) in enumerate(
                    [*zip("11122", "aaaab"), (None, "a"), (None, "a")]
                )
            ]
        },
        "row_count > 0",
        [("staged_products", 7, 2, 2, 3, 1)],
    ),
    "audit_sale_ids": (
        {
            "fact_sales": [sale(1, day=JAN), sale(2, day=JAN), sale(3, sale_id="x")],
            "staged_facts": [
                {
                    "sale_id": sale_id(1, 501, JAN),
                    "order_id": "9",
                    "product_id": "501",
                    "sale_date": JAN,
                }
            ],
        },
        "true",
        [(sale_id(1, 501, JAN), 2, 2, 1), ("x", 1, 1, 1)],
    ),
    "audit_stale_tax": (
        {
            "fact_sales": [
                sale(1),
                sale(2, amount="10.10"),
                sale(3, amount="10.11"),
                sale(4, amount="4.00"),
            ]
        },
        "true",
        [(JAN, 4, 2, 2, 0.0055 - 0.3)],
    ),
    "audit_calendar_gaps": (
        {
            "dim_dates": [
                {"date_actual": date(2023, 1, day)} for day in (10, 11, 16, 18)
            ],
            "fact_sales": [sale(1), sale(2)],
        },
        "true",
        [
            (date(2023, 1, 12), date(2023, 1, 15), 4, 2, 0),
            (date(2023, 1, 17), date(2023, 1, 17), 1, 0, 0),
        ],
    ),
    "unused_dimension_rows": (
        {
            "dim_products": toys(0, 0),
            "dim_dates": [{"date_actual": JAN}],
            "fact_sales": [sale(1, 1), sale(2, "2 ")],
        },
        "true",
        [("dim_dates", "2023-01-01"), ("dim_products", "2")],
    ),
    "repeated_sales": (
        lines(
            {},
            {"invoice_no": "1001.0", "batch_no": 2, "quantity": 2.9, "discount": 0.0},
            {"invoice_no": "2"},
        ),
        "true",
        [("1001", "501", SALE_DATE, 2, 2, 200, 200, False, True)],
    ),
    "customer_move_log": (
        lines(
            {},
            {"country": "Peru"},
            {"batch_no": 2, "country": "UK"},
            {"batch_no": 3},
            {"batch_no": 4},
        ),
        "true",
        [
            ("12345", 2, "India", "North", "UK", "North"),
            ("12345", 3, "UK", "North", "India", "North"),
        ],
    ),
    "product_change_log": (
        lines(
            {},
            {"batch_no": 2, "unit_price": 100.004},
            {"batch_no": 3, "unit_price": 90.0},
        ),
        "true",
        [("501", 3, "Mouse", "Accessories", 100, "Mouse", "Accessories", 90)],
    ),
    "monthly_restatement": (
        lines(
            {"day": JAN}, {"day": JAN, "invoice_no": "2", "revenue": 10.0}, {"day": FEB}
        )
        | {"fact_sales": [sale(1001, day=JAN), sale(2, day=JAN)]},
        "true",
        [(JAN, 20, 0, 0, 1, 190, 210), (FEB, 0, 1, 200, 0, 0, 200)],
    ),
    "monthly_customer_flow": (
        {
            "fact_sales": [
                sale(1, day=day, customer_id=customer)
                for customer, day in zip("aaba", (JAN, FEB, FEB, APR))
            ]
        },
        "true",
        [
            (JAN, 1, 1, 0, 0, 0),
            (FEB, 2, 1, 1, 0, 0),
            (MAR, 0, 0, 0, 0, 2),
            (APR, 1, 0, 0, 1, 0),
        ],
    ),
    "customer_rfm_scores": (
        {
            "fact_sales": [
                sale(order, 1, *sale_args)
                for order, sale_args in enumerate(
                    [(JAN, "a"), (FEB, "a"), (FEB, "b", "5.00"), (JAN, "c")]
                )
            ]
        },
        "true",
        [("a", 0, 2, 20, 2, 4, 4), ("b", 0, 1, 5, 2, 1, 1), ("c", 31, 1, 10, 1, 1, 2)],
    ),
    "monthly_category_trend": (
        {
            "dim_products": toys(0),
            "fact_sales": [
                sale(1, 1, JAN, amount="30.00"),
                sale(2, 1, FEB),
                sale(3, 1, NEXT_JAN, amount="45.00"),
            ],
        },
        "true",
        [
            ("Toys", JAN, 30, None, None, None, None),
            ("Toys", FEB, 10, 30, None, -66.67, None),
            ("Toys", NEXT_JAN, 45, None, 30, None, 50),
        ],
    ),
    "shipping_delay_trend": (
        {
            "dim_shipping": [
                {"shipping_id": "SHIP_NORTH_INDIA", "shipping_carrier": "Cart"}
            ],
            "fact_sales": [
                sale(order, shipping_delay_days=days)
                for order, days in enumerate((0, 1, 2, 9))
            ],
        },
        "true",
        [("Cart", JAN, 4, 3, 3, 1, 9, 9)],
    ),
    "order_value_trend": (
        {
            "fact_sales": [
                sale(1, day=JAN),
                sale(1, day=FEB),
                sale(2, day=JAN, amount="5.01"),
            ]
        },
        "true",
        [(JAN, 2, 3, 1, 12.51, 5.01, 20)],
    ),
    "geographic_rollup": (
        {
            "dim_customers": [
                {"customer_id": key, "country": "UK", "region": key.upper()}
                for key in "ns"
            ],
            "fact_sales": [
                sale(1, 1, JAN, "n"),
                sale(1, 2, JAN, "s"),
                sale(2, 1, FEB, "s"),
                sale(3),
            ],
        },
        "true",
        [
            (JAN, "country", "UK", None, 2, 2, 3, 30),
            (JAN, "region", "UK", "N", 1, 1, 1, 10),
            (JAN, "region", "UK", "S", 1, 2, 2, 20),
            (JAN, "total", None, None, 2, 2, 3, 30),
        ],
    ),
    "revenue_bridge": (
        {
            "dim_products": toys(0, 0, 0),
            "fact_sales": [
                sale(1, 1, JAN, amount="10.01", quantity_ordered=2),
                sale(2, 1, NEXT_JAN, amount="6.00"),
                sale(3, 2, JAN, amount="3.00"),
                sale(4, 3, NEXT_JAN, amount="7.00"),
            ],
        },
        "true",
        [("Toys", NEXT_JAN, 13.01, 7, 3, -5.01, 1, 13)],
    ),
    "inventory_review": (
        {
            "dim_products": toys(1, 5, 5, 5),
            "fact_sales": [
                sale(1, 1, APR, amount="80.00", quantity_ordered=7),
                sale(2, 2, JAN),
                sale(3, 3, FEB),
            ],
        },
        "true",
        [
            ("1", 1, 80, APR, "A", 7, 12.86),
            ("2", 5, 10, JAN, "B", 0, None),
            ("3", 5, 10, FEB, "B", 1, 450),
            ("4", 5, 0, None, "C", 0, None),
        ],
    ),
}


def normalize_rows(result):
    def normalize_value(value):
        return (
            repr(round(float(value), 9))
            if isinstance(value, (int, float, Decimal))
            else value
        )

    return sort_rows(tuple(map(normalize_value, row)) for row in result)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected queries, run concurrently because each leaves most cores idle."""

    def run_query(name, dataset_dir):
        tables, condition, _ = CASES[name]
        return rows(
            get_dataset_queries()[name](
                spark, write_dataset(dataset_dir, **tables)
            ).filter(condition)
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(CASES[name][2])
