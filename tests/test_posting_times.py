"""Test rounding and validation of transaction timestamps, using synthetic valid and invalid values."""

from __future__ import annotations

from itertools import product

from bankstrata.functions.dates import timestamp_mismatches_parts, round_to_second
from tests.support import create_df, get_physical_plan, to_sorted_tuples


def test_round_to_second_uses_integer_arithmetic(spark):
    base_timestamp = "TIMESTAMP_NTZ '1969-12-31 23:59:58'"
    df = spark.range(16).selectExpr(
        "id", f"{base_timestamp} + id * INTERVAL '0.25' SECOND AS at"
    )
    rounded_df = df.selectExpr(
        "id",
        f"CAST(({round_to_second('at')} - {base_timestamp}) * 1000 AS bigint) AS millis",
    )
    assert to_sorted_tuples(rounded_df) == [
        (quarter_seconds, (quarter_seconds + 2) // 4 * 1000)
        for quarter_seconds in range(16)
    ]
    assert "round(" not in get_physical_plan(rounded_df)


def test_timestamp_matches_only_same_date_and_exact_time_string(spark):
    timestamps = [
        "2025-03-09 02:30:07",
        "2025-03-09 02:30:07.5",
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59",
        None,
    ]
    dates = ["2025-03-09", "0001-01-01", "1969-12-31", None]
    times = [
        "02:30:07",
        "2:30:07",
        "02:30:07 ",
        "02:30:07.5",
        "03:30:07",
        "00:00:00",
        "23:59:59",
        "",
        None,
    ]
    cases = [
        (case_id, *case)
        for case_id, case in enumerate(product(timestamps, dates, times))
    ]
    df = create_df(
        spark,
        {"number": "int", "at": "timestamp_ntz", "day": "date", "clock": "string"},
        cases,
    )
    assert to_sorted_tuples(
        df, "number", timestamp_mismatches_parts("at", "day", "clock")
    ) == [
        (
            case_id,
            None if None in (timestamp, date, time) else timestamp != f"{date} {time}",
        )
        for case_id, timestamp, date, time in cases
    ]
