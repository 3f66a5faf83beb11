"""Generate a small, random test archive of edge cases that still conform to the schemas.

Covers frequent key collisions, tied timestamps, boundary values for each type, and one missed delivery per source.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from bankstrata.model import codes
from bankstrata.model.sources import (
    ACCOUNTS,
    SOURCES,
    SOURCES_BY_NAME,
    TRANSACTIONS,
    Source,
)
from tests.flawless import VALID_RECORDS

DELIVERY_TIMES = (
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 6, 30, 6, 0, 0, 500_000),
    datetime(2025, 6, 30, 22),
)
EDGE_CASE_STRINGS = (
    "",
    " ",
    "N/A",
    'a\r\nb"',
    "x" * 51 + "  ",
    "😀" * 51,
    "unknown",
    "A@b.cd ",
    "a@B.cd",
)
CODES = {
    "transaction_type": (*codes.TRANSFER_TYPES, "Fee", "Purchase"),
    "debit_credit": ("D", "D", "C"),
    "account_type": ("Checking", "Savings"),
    "account_status": ("Active", "Closed"),
    "loan_status": (*codes.NOT_GRANTED_STATUSES, *codes.GRANTED_STATUSES),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {source.name: _rows(source, rng) for source in SOURCES}


def _rows(source: Source, rng: random.Random) -> list[dict]:
    """Generate a source's rows, including duplicates. A repeated key is usually a small update to its last record."""
    delivery_times = rng.sample(DELIVERY_TIMES, 3)
    rows = []
    last_row_by_key = {}
    for record_no in rng.sample(
        range(-50, 10_000), 700 if source is TRANSACTIONS else 130
    ):
        delivered_at = rng.choice(delivery_times)
        row = {
            column: _generate_value(source, column, delivered_at, rng)
            for column in source.columns
        }
        if row[source.key] in last_row_by_key and rng.random() < 0.7:
            changed_columns = [
                source.stamp or source.key,
                *rng.sample(list(row), rng.randrange(3)),
            ]
            row = {
                **last_row_by_key[row[source.key]],
                **{column: row[column] for column in changed_columns},
            }
        last_row_by_key[row[source.key]] = row
        rows += [
            {**row, "extracted_at": delivered_at, "record_no": record_no}
        ] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _id(source: Source, rng: random.Random) -> str | None:
    key = f"{source.key_prefix}{rng.randrange(250 if source is TRANSACTIONS else 14)}"
    malformed_keys = (
        f" {key}",
        f"{key} ",
        key.lower(),
        f"\t{key}",
        key + "'\\${x}",
        "",
        " ",
        None,
    )
    return key if rng.random() < 0.8 else rng.choice(malformed_keys)


def _generate_value(
    source: Source, column: str, delivered_at: datetime, rng: random.Random
):
    source_by_key_column = {
        source.key: source.name,
        "counterpart_account_id": ACCOUNTS.name,
        **source.parents,
    }
    if column in source_by_key_column:
        return _id(SOURCES_BY_NAME[source_by_key_column[column]], rng)

    data_type = source.columns[column]
    typical_values = CODES.get(column, [VALID_RECORDS[source].get(column)])
    if data_type == "timestamp_ntz":
        typical_values = [
            delivered_at - timedelta(minutes=minutes)
            for minutes in (0, 1, 5, 10, 600, 1440, 20_000)
        ]
        edge_values = (
            *DELIVERY_TIMES,
            delivered_at + timedelta(microseconds=1),
            "1999-12-31 23:59:59.5",
            "9999-12-31 23:59:58.7",
        )
    elif data_type.startswith("decimal"):
        precision, scale = map(int, data_type[len("decimal(") : -1].split(","))
        max_value = f"{'9' * (precision - scale)}.{'9' * scale}"
        edge_values = (
            max_value,
            f"-{max_value}",
            "0",
            "1",
            "-0.5",
            f"0.{'1':0>{scale}}",
        )
    else:
        edge_values = {
            "date": (
                delivered_at.date(),
                "0001-01-01",
                "1582-10-10",
                "1900-01-01",
                "9000-12-31",
            ),
            "int": (0, 1, 90, 600, 2**31 - 1, 1 - 2**31),
            "boolean": (True, False),
            "string": EDGE_CASE_STRINGS,
        }[data_type]
    return rng.choice(typical_values if rng.random() < 0.7 else (None, *edge_values))
