"""Generate small tables with a high rate of varied data quality issues. All names, addresses and errors are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark.sources.schemas import EXPORT_RECORD_SCHEMA, INVOICE_LINE_SCHEMA

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Jane Moore",
    "Jane Moore\n",
    "Jane Moore\n\n",
    "Jane\nMoore",
    "Jane Moore\r\n",
    "Je",
    "jane moore",
    "José",
    "Zoë  Ångström-Ly",
    "Ada Lin　²",
    "Omar\t٣",
    "snake_case 42",
    "李 雷",
    "𝒜 𝟗 🌿",
    "Mono!",
]
_EMAILS = [
    None,
    "",
    " a@quillbox.example ",
    "b@fern mail.example\n",
    "c@QUILLBOX.example",
    "d@quillboxXexample",
]
_PRODUCTS = [
    "MUG",
    "mug",
    "MUG ",
    "",
    "NULL",
    'FRAME 6", OAK',
    "CRÈME\nJUG",
    "Ａ",
    "𝒜",
    "LAMP",
]
_CATEGORIES = [
    "[]",
    "[KADIN]",
    "[ERKEK, KAMP]",
    "[MINICOCUK]",
    "[kadin]",
    "[ÇOCUK]",
    "[KADIN, ERKEK]",
    "[K.DIN]",
]
_BAD_DATES = [
    "",
    "2011-02-30",
    "0000-01-01",
    "2011-1-5",
    " 2011-01-05",
    "2011-01-05T10:00:00",
    "2011-01-05 24:00:00",
]


def write_edge_case_tables(folder: Path) -> None:
    """Write every table except the workbooks as Parquet. The output is deterministic."""
    rng = random.Random(7)
    export_fields = list(to_arrow_schema(EXPORT_RECORD_SCHEMA))
    string = pa.string()
    int64 = pa.int64()
    string_list = pa.list_(pa.string())
    updates = [
        (n, datetime(2011, 12, 11 + rng.randrange(3)), *_generate_export_record(rng))
        for n in range(60)
    ]
    tables = {
        "invoice_lines": (
            to_arrow_schema(INVOICE_LINE_SCHEMA),
            generate_skewed_invoice_lines(rng),
        ),
        "channel_customers": (
            [("row_id", int64), *export_fields],
            [(3 * n, *_generate_export_record(rng)) for n in range(150)],
        ),
        "channel_updates": (
            [("update_id", int64), ("exported_at", pa.timestamp("us")), *export_fields],
            updates * 2,
        ),
        "channel_csv_lines": (
            {
                "line_id": int64,
                "file_name": string,
                "line_no": int64,
                "raw_line": string,
            },
            [
                (2 * n, f"export_{n // 50}.csv", n % 50 + 1, _generate_csv_line(rng))
                for n in range(200)
            ],
        ),
        "contacts": (
            {"id": int64, "name": string, "age": int64, "email": string},
            [
                (n, name, rng.choice([None, -3, 40]), rng.choice(_EMAILS))
                for n, name in enumerate(EDGE_CASE_TEXTS * 2)
            ],
        ),
        "documents": (
            {"doc_id": int64, "text": string},
            list(enumerate([*EDGE_CASE_TEXTS, "word" * 50_000 + "!"])),
        ),
        "segment_rules": (
            {
                "rule_id": int64,
                "rule_set": string,
                "code_pattern": string,
                "segment": string,
            },
            [
                (1, "first", "[1-", "broken"),
                (2, "first", "^[45]", "111"),
                (3, "first", "1", "has_a_one"),
                (4, "First", "5$", "big"),
                (5, "nothing", "(", "broken"),
            ],
        ),
        "campaigns": (
            {
                "campaign_id": int64,
                "campaign_name": string,
                "segments": string_list,
                "interests": string_list,
            },
            [
                (
                    1,
                    "plain",
                    ["champions", "hibernating", "champions"],
                    ["KADIN", "COCUK"],
                ),
                (2, "no interests", ["hibernating", None], None),
                (3, "empty interests", ["at_risk", "hibernating"], []),
                (4, "no segments", None, ["KADIN"]),
                (5, "null interest", ["hibernating"], [None]),
                (
                    6,
                    "literal",
                    ["hibernating", "loyal_customers", "Champions"],
                    ["K.DIN", "[ERKEK"],
                ),
                (7, "empty text", ["potential_loyalists"], [""]),
            ],
        ),
    }
    for name, (fields, rows) in tables.items():
        schema = pa.schema(fields)
        shuffled_rows = rng.sample(rows, len(rows))
        pq.write_table(
            pa.table(list(zip(*shuffled_rows, strict=True)), schema=schema),
            folder / f"{name}.parquet",
        )


def generate_skewed_invoice_lines(rng: random.Random) -> list[tuple]:
    """Generate invoice lines where one customer has about a third of the rows, some invoices span months, and June is empty."""
    new_customer_line = (
        "900",
        "S1",
        "MUG",
        1,
        datetime(2011, 12, 9),
        2.55,
        0,
        "Velmark",
        datetime(2011, 12, 10),
    )
    lines = [new_customer_line]
    for i in range(260):
        customer_id = 1 if i % 3 == 0 else rng.randrange(2, 70)
        invoice = rng.choices(["", "C", "c", "A"], [20, 2, 1, 1])[0] + str(
            rng.choice([i] * 9 + [7])
        )
        tenure_days = 120 if customer_id % 3 == 0 else 745
        invoiced_at = datetime(2009, 12, 1) + timedelta(
            hours=6 * rng.randrange(4 * tenure_days)
        )
        invoiced_at = (
            invoiced_at.replace(month=7) if invoiced_at.month == 6 else invoiced_at
        )
        country = rng.choices(
            ["Velmark", "velmark", "Ostrevia", f"Isle {i}"], [30, 3, 9, 1]
        )[0]
        for _ in range(rng.randint(1, 5)):
            quantity = rng.choices([1, 2, 6, 0, -3, 9_000], [90, 60, 30, 5, 8, 1])[0]
            price = rng.choices(
                [0.1, 0.2, 0.3, 2.55, 0.0, -4.0, math.nan, 800.0],
                [50, 50, 50, 50, 9, 9, 4, 1],
            )[0]
            values = [
                invoice,
                "S1",
                rng.choice(_PRODUCTS),
                quantity,
                invoiced_at,
                price,
                customer_id,
                country,
            ]
            loaded_at = invoiced_at + timedelta(
                hours=rng.choices([1, 24, 25, 6_000], [12, 1, 1, 2])[0]
            )
            lines += [(*_inject_nulls(rng, values, 0.01), loaded_at)] * rng.choices(
                [1, 3], [15, 1]
            )[0]
    return lines


def _inject_nulls(rng: random.Random, values: list, rate: float) -> list:
    return [None if rng.random() < rate else value for value in values]


def _generate_export_record(rng: random.Random) -> list:
    def generate_date_string() -> str:
        timestamp = datetime(2011, 1, 1) + timedelta(hours=7 * rng.randrange(1_000))
        return rng.choices(
            [f"{timestamp:%Y-%m-%d}", str(timestamp), rng.choice(_BAD_DATES)], [6, 2, 1]
        )[0]

    master_id = (
        "hot"
        if rng.random() < 1 / 3
        else rng.choice(["k", "K", "é", "Ａ", "𝒜"]) * rng.randint(1, 25)
    )
    channels = rng.choices(["Web", "web", "", "App"], k=2)
    order_counts = rng.choices([0.0, 1.0, 2.0, 9.0, math.nan], [9, 20, 6, 2, 1], k=2)
    spend_totals = rng.choices(
        [0.0, 9.5, 120.25, 0.1, -20.0, math.nan], [6, 9, 9, 9, 2, 1], k=2
    )
    values = [
        master_id,
        *channels,
        generate_date_string(),
        generate_date_string(),
        generate_date_string(),
        generate_date_string(),
        *order_counts,
        *spend_totals,
        rng.choice(_CATEGORIES),
    ]
    return _inject_nulls(rng, values, 0.03)


def _generate_csv_line(rng: random.Random) -> str:
    fields = [
        "" if value is None else str(value) for value in _generate_export_record(rng)
    ]
    fields[1] = rng.choice([fields[1], '""', '"say ""hi"", twice"', " padded "])
    fields[9] = rng.choices(
        [fields[9], '"12,50"', "pending", "1e3", "5.", '"7"', " 7"],
        [30, 1, 1, 1, 1, 1, 1],
    )[0]
    well_formed = ",".join([*fields[:-1], f'"{fields[-1]}"'])
    malformed_lines = [
        "",
        " ",
        well_formed[:30],
        well_formed[:-1],
        well_formed + ",extra",
        well_formed + " ",
        'a"b' + well_formed,
        well_formed.replace(",", ";"),
    ]
    return well_formed if rng.random() < 0.8 else rng.choice(malformed_lines)
