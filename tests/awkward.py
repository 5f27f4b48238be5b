"""A small synthetic dataset of edge cases that still satisfy the table constraints.

The data is skewed: one registered customer has a third of the lines, mostly on a single day. A third
of the buyers have identical metrics, one month is empty, and strings cover common CSV pitfalls.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.rows import as_text, customer, erasure, line, make_feed_row, product
from tillscope.sources import schemas
from tillscope.sources.dataset import EXTRACT_FILES

# Force small tables through the code paths for large ones: salted joins and many partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Synthetic, deliberately malformed strings and numbers.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", \\ ok',
    "two\r\nlines\n",
    "#x",
    "é",
    "é",
    "🛒",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 3 ",
    "+02",
    "4.505",
    "-4.505",
    "4.",
    ".5",
    "1e3",
    "3\n",
    "٣",
    "1" * 16,
]
INVALID_DATES = [None, "", "2024-11-31", "2024-12", "0000-12-01", " 2024-12-01"]
EDGE_CASE_DATES = [*INVALID_DATES, "0001-01-01", "2024-10-31"]

COUNTRIES = (
    ["Norland"] * 8 + ["Sudmark"] * 4 + [None, None, "", "", 'say "hi", \\ ok', "é"]
)
CUSTOMER_IDS = [f"C{number:03d}" for number in range(100)]
TIED_CUSTOMER_IDS = [f"TWIN{number:02d}" for number in range(50)]
PRODUCT_IDS = [f"P{number:02d}" for number in range(24)]


def write_table(directory: Path, name: str, rows: list, schema) -> None:
    """Write rows to `<directory>/<name>.parquet` using small row groups."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, directory / f"{name}.parquet", row_group_size=200)


def _generate_line(
    rng: random.Random, key: str, start_date: date, num_days: int
) -> tuple:
    transaction_date = start_date + timedelta(days=rng.randrange(num_days))
    quantity = rng.choice([1, 1, 1, 2, 3, 7, 40, -1, -2, 0])
    price = (
        Decimal(rng.choice([0, -250, *[rng.randrange(1, 90000) for _ in range(12)]]))
        / 100
    )
    return line(
        key,
        customer=rng.choice(
            [*CUSTOMER_IDS, None, "", " ", "c001", "C001 ", "NEWCOMER"]
        ),
        on=(
            None
            if rng.random() < 0.03 or f"{transaction_date:%Y-%m}" == "2023-03"
            else transaction_date
        ),
        quantity=quantity,
        revenue=price * quantity + Decimal(rng.randrange(3)) / 100,
        product=rng.choice([*PRODUCT_IDS[:-2], None, "", "UNLISTED"]),
        price=price,
        country=rng.choice(COUNTRIES + EDGE_CASE_STRINGS),
        channel=rng.choice(["Web", "Shop", None, ""]),
    )


def _generate_lines(rng: random.Random) -> list[tuple]:
    lines = [
        _generate_line(rng, f"T{number:04d}", date(2022, 9, 1), 900)
        for number in range(800)
    ]
    lines += [
        line(f"H{n:04d}", "HOT", "2024-12-24" if n % 4 else "2023-05-05", revenue=n / 8)
        for n in range(430)
    ]
    lines += [
        line(f"W{key}", key, "2023-08-08", revenue="20.05") for key in TIED_CUSTOMER_IDS
    ]
    return lines + [
        line("U1", "UNDATED", None),
        line("R1", "RETURNER", quantity=-1, revenue=-10),
        line("N1", "NEGATIVE", revenue="-0.01"),
        line("N2", "NEGATIVE", revenue="-0.02"),
    ]


def _generate_extract(rng: random.Random, rows: list[tuple], schema) -> list[tuple]:
    edge_cases_by_type = {
        schemas.STRING: EDGE_CASE_STRINGS,
        schemas.DATE: EDGE_CASE_DATES,
    }
    extract = [tuple(schema.names)]
    for row in rows:
        corrupted = list(as_text(row))
        col_index = rng.randrange(len(row))
        corrupted[col_index] = rng.choice(
            edge_cases_by_type.get(schema[col_index].dataType, EDGE_CASE_NUMBERS)
        )
        intact = [as_text(row)]
        extract += rng.choice(
            [[], intact, intact, intact * 3, [corrupted] * 2, [*intact, corrupted]]
        )
    return extract


def _generate_feeds(rng: random.Random, lines: list[tuple]) -> tuple[list, list]:
    keys = [row[0] for row in lines[::12]] + [f"F{number:03d}" for number in range(120)]
    periods = [(date(2025, 1, 1), 31)] * 3 + [(date(2024, 10, 1), 92)]
    versions = [
        _generate_line(rng, rng.choice(keys), *rng.choice(periods)) for _ in range(300)
    ]
    transactions = [
        make_feed_row(n, rng.randrange(12) * 5003, row)
        for n, row in enumerate(versions)
    ]
    customers = []
    for number in range(90):
        key = rng.choice([*CUSTOMER_IDS[:30], "NEWCOMER", "STRANGER"])
        upsert = (
            *customer(key, rng.choice(COUNTRIES), opt_in=rng.choice([0, 1, 1, None])),
            False,
        )
        customers.append(
            make_feed_row(
                number, rng.randrange(5), rng.choice([upsert, upsert, erasure(key)])
            )
        )
    return (
        transactions + transactions[:1] * 150 + transactions[::9],
        customers + customers[::7],
    )


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (
            order_id,
            line_number,
            rng.choice([*CUSTOMER_IDS[:5], "HOT", None, "", "c001"]),
            rng.choice([*PRODUCT_IDS, None]),
            rng.choice([datetime(2024, 2, 29, 23, 59, 59), datetime(2023, 1, 1), None]),
            rng.choice([0, 1, 3, 10, None]),
            rng.choice(
                [Decimal("1.0050"), Decimal("-2.3450"), Decimal("0.3349"), None]
            ),
            rng.choice([True, False, None]),
            rng.choice(EDGE_CASE_STRINGS),
        )
        for order_id in (0, 7, 9_999_999_999, 123_456_789_012)
        for line_number in range(1, 16)
    ]
    return rows + rows[::4]


def _write_warehouse(rng: random.Random, directory: Path) -> None:
    edge_case_floats = [None, float("nan"), float("inf"), float("-inf"), 0.0, 0.5, -2.0]
    tables = {
        "lineitem": {
            "l_orderkey": [rng.choice([1, rng.randrange(130)]) for _ in range(600)],
            "l_quantity": [
                rng.choice(edge_case_floats + [3.0] * 12) for _ in range(600)
            ],
            "l_extendedprice": [
                rng.choice(edge_case_floats + [rng.randrange(9999) / 100] * 20)
                for _ in range(600)
            ],
            "l_returnflag": [
                rng.choice(["A", "N", "R", "r", None]) for _ in range(600)
            ],
        },
        "orders": {
            "o_orderkey": list(range(120)),
            "o_custkey": [rng.choice([None, *range(45)]) for _ in range(120)],
            "o_orderdate": [
                datetime(2001, 1 + key % 7, 9, 23) if key % 9 else None
                for key in range(120)
            ],
        },
        "customer": {"c_custkey": list(range(40))},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")


def write_dataset(directory: Path) -> None:
    """Write all source tables to `directory`, using a fixed seed for deterministic output."""
    rng = random.Random(11)
    registered_ids = [
        *CUSTOMER_IDS,
        *TIED_CUSTOMER_IDS,
        "HOT",
        "",
        "UNDATED",
        "RETURNER",
        "NEGATIVE",
        "IDLE",
    ]
    categories = ["Kitchen", "Garden", "garden", None, ""]
    retail_tables = {
        "transactions": _generate_lines(rng),
        "customers": [
            customer(
                key,
                country=rng.choice(COUNTRIES) if key != "HOT" else "Solitude",
                age=rng.choice(["18-24", "65+", None, ""]),
                gender=rng.choice(["F", "M", None]),
                opt_in=rng.choice([0, 1, 1, 2]),
            )
            for key in registered_ids
        ],
        "products": [
            product(key, rng.choice(categories), rng.choice(EDGE_CASE_STRINGS))
            for key in PRODUCT_IDS
        ],
    }
    for name, rows in retail_tables.items():
        schema = schemas.RETAIL_SCHEMAS[name]
        write_table(directory, f"retail_{name}", rows, schema)
        if name == "transactions":
            redated_rows = [line(row[0], on="2024-11-15") for row in rows[:12]]
            new_rows = [line(f"X{number}", on="2024-12-31") for number in range(12)]
            recent_rows = [
                row for row in rows if row[3] and row[3] >= date(2024, 10, 20)
            ]
            rows = recent_rows + redated_rows + new_rows
        write_table(
            directory,
            EXTRACT_FILES[name],
            _generate_extract(rng, rows, schema),
            schemas.to_string_schema(schema),
        )

    transaction_feed, customer_feed = _generate_feeds(
        rng, retail_tables["transactions"]
    )
    write_table(
        directory, "transaction_feed", transaction_feed, schemas.TRANSACTION_FEED
    )
    write_table(directory, "customer_feed", customer_feed, schemas.CUSTOMER_FEED)
    write_table(
        directory, "order_lines", _generate_order_lines(rng), schemas.ORDER_LINES
    )
    _write_warehouse(rng, directory)
