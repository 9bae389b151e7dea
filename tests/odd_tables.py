"""Generate small tables with the real schemas, edge-case values and deliberate collisions.

All names, tax IDs, addresses and malformed strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hubwright.sources.datasets import DATASETS, INTERNAL_TABLES, SOURCE_EXPORTS

NUM_ROWS = 260
NUM_PEOPLE = 70

TEXTS = [
    "a",
    "A",
    " a ",
    "b",
    "",
    " ",
    "^^",
    "a||b",
    "é",
    "日本",
    "😀",
    "x\t",
    "007",
    "#1",
]
TEXTS += [
    'q"uote, comma',
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "back\\slash",
    "SÃ£o",
    "Â ",
]
NAMES = ["Ana", "ana ", "Anna", "Ãna", "Bia", "Bea", "Zé😀", "Ze", "Lima, Ana", "", " "]
AMOUNTS = [
    "10",
    "10.5",
    " 999.99 ",
    "-3.25",
    "4000.00",
    "15000",
    "1,5",
    "1e3",
    "+1",
    ".5",
    "5.",
]
AMOUNTS += ["1.234", "12\n", "\t7", "1234567890123", "١٢", "n/a", ""]
TIMES = [
    "2026-07-25 10:00:00",
    "2026-07-21 20:00:00",
    "2026-08-02 23:59:59",
    "2025-01-01 00:00:00",
]
TIMES += [
    "2026-02-30 10:00:00",
    "2026-7-5 10:00:00",
    "2026-07-25T10:00:00",
    "2026-07-25",
]
TIMES += [" 2026-07-25 10:00:00", "2026-07-25 10:00:00\n", "2026-07-25 24:00:00"]
RESCUED_DATA = [
    '{"a":"x\\n\\"y","_file_path":"f"}',
    '{ "n" : 1.50, "o": {"k": [1, 2.0]}, "z": null }',
]
RESCUED_DATA += [
    '{"e":1E+2,"t":true,"s":"null","p":"a,b}"}',
    "{}",
    '{"_file_path":"f"}',
    "[1]",
    "null",
]
RESCUED_DATA += [
    "not json",
    '{"a":1} tail',
    "{'a':1}",
    '{"a":',
    "",
    '{"a.b`":"\\u00e9"}',
]

_FIRST_LOAD_TIME = datetime(2026, 7, 21, 20)
LOAD_TIMES = [
    _FIRST_LOAD_TIME + timedelta(hours=29 * n, microseconds=120_000 * n)
    for n in range(10)
]
LOAD_TIMES += [datetime(2026, 7, 22), datetime(2026, 7, 28), datetime(2026, 7, 21, 8)]


def write_edge_case_tables(
    reference_dir: Path, output_dir: Path, seed: int = 1
) -> None:
    """Write all twelve tables to `output_dir`, using the table schemas in `reference_dir`."""
    rng = random.Random(seed)
    for name in (*DATASETS, *SOURCE_EXPORTS, *INTERNAL_TABLES):
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        if name == "customer_master":
            rows = [
                _generate_master_row(rng, schema, index)
                for index in range(NUM_PEOPLE - 10)
            ]
        elif name == "change_events":
            rows = [
                _generate_event(rng, schema, index) for index in range(3 * NUM_ROWS)
            ]
        else:
            rows = [
                _generate_row(rng, schema) | _generate_lineage(rng, name)
                for _ in range(NUM_ROWS)
            ]
            rows += [
                _generate_duplicate(rng, row, name)
                for row in rng.sample(rows, NUM_ROWS // 3)
            ]
        if name != "customer_master":
            rows += rng.sample(rows, len(rows) // 10)
        if name in DATASETS:
            first_file_rows = [
                row for row in rows if row["_source_file"] == rows[0]["_source_file"]
            ]
            rows += [row | {"_source_file": "again"} for row in first_file_rows]
            rows += [row | {"_source_file": "doubled"} for row in 2 * first_file_rows]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _generate_row(rng: random.Random, fields) -> dict:
    return {
        field.name: None if rng.random() < 0.12 else _value(rng, field)
        for field in fields
        if not field.name.startswith("_")
    }


def _value(rng: random.Random, field: pa.Field):
    name, dtype = field.name, field.type
    if pa.types.is_struct(dtype):
        return _generate_row(rng, dtype)
    if pa.types.is_boolean(dtype):
        return rng.random() < 0.5
    if pa.types.is_integer(dtype):
        return rng.choice([-50, -1, 0, 1, 20, 21, 300, 999, 5000, 2**31 - 1])
    if pa.types.is_decimal(dtype):
        large_values = (
            ["-20.05", "999.99", "4999.99", "90000.01"] if dtype.precision > 3 else []
        )
        return Decimal(rng.choice(["0.00", "1.50", "4.25", *large_values]))
    if pa.types.is_date(dtype):
        return date(1990, 1, rng.randint(1, 3))
    if pa.types.is_timestamp(dtype):
        return rng.choice(LOAD_TIMES) + timedelta(days=10)
    return _generate_text(rng, name)


def _generate_text(rng: random.Random, column_name: str) -> str:
    if column_name == "customer_unique_id":
        random_ids = [f"p{rng.randrange(NUM_PEOPLE)}" for _ in range(8)]
        return rng.choice(["p0", "p0", "", "P1", *random_ids])
    if column_name in ("payment_sequential", "order_item_id"):
        return rng.choice(["1", "1", "01", " 1", "2", ""])
    if column_name.endswith("_id"):
        return _add_noise(rng, f"id{rng.randrange(NUM_PEOPLE)}", hot="id0")
    if "email" in column_name:
        return _add_noise(
            rng, f"m{rng.randrange(700)}{rng.choice(['@', '@', '@@'])}x.test", "n@a"
        )
    if column_name == "cpf" or "phone" in column_name:
        digits = f"{rng.randrange(300):011d}"
        return rng.choice(
            [digits, digits, f"{digits[:9]}-{digits[9:]}", f"+55 {digits}", "123"]
        )
    if column_name == "payment_value":
        return rng.choice(AMOUNTS)
    if column_name == "order_purchase_timestamp":
        return rng.choice(TIMES)
    return rng.choice(NAMES if column_name.endswith("_name") else TEXTS)


def _add_noise(rng: random.Random, text: str, hot: str) -> str:
    noisy_values = [
        text.upper(),
        f" {text} ",
        f"{text}\t",
        hot,
        hot,
        rng.choice(["", " ", "^^"]),
    ]
    return rng.choice(noisy_values) if rng.random() < 0.4 else text


def _generate_lineage(rng: random.Random, table_name: str) -> dict:
    if table_name not in DATASETS:
        return {}
    load_time = rng.choice(LOAD_TIMES)
    return {
        "_rescued_data": rng.choice(RESCUED_DATA) if rng.random() < 0.1 else None,
        "_source_file": f"file-{rng.randrange(60)}",
        "_source_file_name": "name",
        "_source_file_size": 1,
        "_source_file_modification_time": load_time,
        "_source_system": rng.choice([DATASETS[table_name].system, "archive", "zone"]),
        "_source_entity": DATASETS[table_name].entity,
        "_source_date": rng.choice(
            [load_time.date(), load_time.date(), date(2026, 7, 21), None]
        ),
        "_ingested_at": load_time,
    }


def _generate_duplicate(rng: random.Random, row: dict, table_name: str) -> dict:
    """Copy the row with some strings uppercased, in the same ingestion batch or a different one."""
    duplicate = {
        name: value.upper() if isinstance(value, str) and rng.random() < 0.2 else value
        for name, value in row.items()
    }
    return duplicate | (
        _generate_lineage(rng, table_name) if rng.random() < 0.7 else {}
    )


def _generate_master_row(rng: random.Random, schema: pa.Schema, index: int) -> dict:
    keys = {"customer_unique_id": f"p{index}", "global_customer_id": f"g{index}"}
    return _generate_row(rng, schema) | keys


def _generate_event(rng: random.Random, schema: pa.Schema, index: int) -> dict:
    event_types = [
        "LOGIN",
        "NEW_ORDER",
        "NEW_ORDER",
        "LOYALTY_REDEEM",
        "LOYALTY_REDEEM",
        "NEW_CUSTOMER",
    ]
    event_types += [
        "PHONE_CHANGED",
        "EMAIL_CHANGED",
        "ADDRESS_CHANGED",
        "login",
        "NEW_ORDER ",
    ]
    return _generate_row(rng, schema) | {
        "event_id": index * 7919 % 10007 - 50,
        "event_time": rng.choice(LOAD_TIMES) + timedelta(days=10),
        "received_at": rng.choice(LOAD_TIMES) + timedelta(days=14),
        "event_type": rng.choice(event_types),
    }
