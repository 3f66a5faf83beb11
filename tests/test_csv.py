"""Tests for CSV file I/O and line-level parsing. All malformed lines are synthetic."""

from __future__ import annotations

import calendar
import csv
import io

import pytest

from bankstrata.jobs.posting_files import (
    BAD_LINES,
    FILE_ERRORS,
    POSTINGS,
    ingest_posting_files,
)
from bankstrata.sources.csv_extracts import CORRUPT_RECORD_COLUMN, read_csv, write_csv
from bankstrata.sources.csv_lines import LINE_COLUMNS, LineFormat
from tests.support import create_df, setting, to_sorted_tuples

ONE_LINE_TEXTS = [
    "",
    " ",
    " a ",
    "\ta",
    ",",
    '"',
    '""',
    'a"b',
    '"a"',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#",
    "é😀",
    "a\x00b",
]
TEXTS = [None, *ONE_LINE_TEXTS, "a\nb", "a\r\nb", "\r", "\ufeffa", "x," * 50_000]

LINE_FORMAT = LineFormat(
    {
        "name": "string",
        "amount": "decimal(6,2)",
        "day": "date",
        "clock": "string",
        "at": "timestamp_ntz",
        "on": "boolean",
    },
    time_columns=["clock"],
)


def create_lines_df(spark, lines, file_name="a.csv"):
    return create_df(
        spark,
        LINE_COLUMNS,
        [
            (file_name, line_no, line)
            for line_no, line in enumerate(["Header", *lines], 1)
        ],
    )


def test_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    schema = {"first": "string", "last": "string"}
    df = create_df(spark, schema, [(first, last) for first in TEXTS for last in TEXTS])
    write_csv(df, f"{tmp_path}/out")
    assert to_sorted_tuples(
        read_csv(spark, f"{tmp_path}/out", schema)
    ) == to_sorted_tuples(df, "*", "NULL")


def test_file_without_multiline_values_is_read_in_parallel(spark, tmp_path):
    schema = {"number": "int", "text": "string"}
    df = create_df(spark, schema, list(enumerate([None, *ONE_LINE_TEXTS] * 50)))
    write_csv(df.coalesce(1), f"{tmp_path}/out")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        result_df = read_csv(spark, f"{tmp_path}/out", schema)
        assert to_sorted_tuples(result_df) == to_sorted_tuples(df, "*", "NULL")
        assert len(set(to_sorted_tuples(result_df, "spark_partition_id()"))) > 3


def test_round_trip_preserves_boundary_values(spark, tmp_path):
    schema = {
        "at": "timestamp_ntz",
        "day": "date",
        "amount": "decimal(18,2)",
        "flag": "boolean",
    }
    boundary_rows = [
        ("0001-01-01 00:00:00.000001", "0001-01-01", "-9999999999999999.99", True),
        ("9999-12-31 23:59:59.999999", "1582-10-10", "0.01", False),
        ("2025-03-09 02:30:00", None, None, None),
    ]
    df = create_df(spark, schema, boundary_rows)
    write_csv(df, f"{tmp_path}/out")
    assert to_sorted_tuples(
        read_csv(spark, f"{tmp_path}/out", schema)
    ) == to_sorted_tuples(df, "*", "NULL")


def test_maps_columns_by_position_and_keeps_corrupt_records(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"Whatever,Else\r\na,1\r\nb,one\r\nc\r\n")
    df = read_csv(spark, f"{tmp_path}/in.csv", {"name": "string", "size": "int"})
    assert to_sorted_tuples(df, "name", "size", CORRUPT_RECORD_COLUMN) == [
        ("a", 1, None),
        ("b", None, "b,one"),
        ("c", None, "c"),
    ]


def test_large_file_with_multiline_values_is_not_split(spark, tmp_path):
    schema = {"number": "int", "text": "string"}
    df = create_df(
        spark, schema, list(enumerate(["plain"] * 500 + ["a\nb", "a\rb", '"\n"']))
    )
    write_csv(df.coalesce(1), f"{tmp_path}/out")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        assert to_sorted_tuples(
            read_csv(spark, f"{tmp_path}/out", schema)
        ) == to_sorted_tuples(df, "*", "NULL")


def test_malformed_values_are_marked_corrupt_instead_of_coerced(spark, tmp_path):
    bad_lines = [
        'a,"1,5",,',
        "b,1.005,,",
        "c,,2025,",
        "d,,2025-03-04 junk,",
        "e,,2025-02-30,",
        "f,,,2",
        "g,1e3,,",
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["Header", *bad_lines, '"h","1.5",2025-03-04,1'])
    )
    schema = {
        "name": "string",
        "amount": "decimal(18,2)",
        "day": "date",
        "flag": "boolean",
    }
    df = read_csv(spark, f"{tmp_path}/in.csv", schema)
    assert [
        corrupt_record
        for _, corrupt_record in to_sorted_tuples(df, "name", CORRUPT_RECORD_COLUMN)
    ] == [*bad_lines, None]
    assert to_sorted_tuples(df)[-1] == ("h", "1.50", "2025-03-04", True, None)


def test_parses_valid_lines_into_typed_columns(spark):
    populated_line = '"a,""b""",-12.5,2024-02-29,23:59:59,2025-01-01 00:00:00.000001,1'
    lines_df = create_lines_df(spark, [populated_line, '"","7",,,,"0"', ",,,,,"])
    assert LINE_FORMAT.rejects(lines_df).isEmpty()
    assert to_sorted_tuples(
        LINE_FORMAT.records(lines_df), "line_no", *LINE_FORMAT.columns
    ) == [
        (
            2,
            'a,"b"',
            "-12.50",
            "2024-02-29",
            "23:59:59",
            "2025-01-01 00:00:00.000001",
            True,
        ),
        (3, "", "7.00", None, None, None, False),
        (4, None, None, None, None, None, None),
    ]


def test_rejects_bad_lines_with_reason(spark):
    invalid_amounts = ("1.234", "12345", ".5", "1.", "+1", " 1", "1e2", '""', "١")
    lines_by_reason = {
        "no text": [None],
        "wrong quoting": ['"a,,,,,', 'a"b,,,,,', '"a"b,,,,,', ' "a",,,,,'],
        "wrong number of fields": ["", ",,,,", ",,,,,,"],
        "malformed amount": [f",{amount},,,," for amount in invalid_amounts],
        "malformed day": [
            f",,{day},,," for day in ("2025-02-29", "2025-1-1", "2025-01-01 00:00:00")
        ],
        "malformed clock": [",,,24:00:00,,", ",,,1:00:00,,"],
        "malformed at": [
            ",,,,2025-01-01T00:00:00,",
            ",,,,2025-01-01 00:00:00.1234567,",
            ",,,,2025-01-01,",
        ],
        "malformed on": [",,,,,2", ",,,,,true", ",,,,,1\r"],
    }
    lines_df = create_lines_df(
        spark, [line for lines in lines_by_reason.values() for line in lines]
    )
    assert LINE_FORMAT.records(lines_df).isEmpty()
    actual = dict(
        to_sorted_tuples(LINE_FORMAT.rejects(lines_df), "line_text", "reason")
    )
    assert actual == {
        line: reason for reason, lines in lines_by_reason.items() for line in lines
    }


def test_accepts_all_and_only_valid_calendar_dates(spark):
    years = (1, 4, 1900, 2000, 2023, 2024, 2100, 2400)
    candidate_dates = [
        f"{year:04}-{month:02}-{day:02}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    valid_dates = [
        (f"{year:04}-{month:02}-{day:02}",)
        for year in years
        for month in range(1, 13)
        for day in range(1, calendar.monthrange(year, month)[1] + 1)
    ]
    assert (
        to_sorted_tuples(
            LineFormat({"day": "date"}).records(
                create_lines_df(spark, candidate_dates)
            ),
            "day",
        )
        == valid_dates
    )


def test_parses_stdlib_csv_writer_output(spark):
    pairs = [
        (first, last)
        for first in ONE_LINE_TEXTS
        for last in (*ONE_LINE_TEXTS, 'long "quoted", ' * 20_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(pairs)
    lines_df = create_lines_df(spark, buffer.getvalue().split("\n")[:-1])
    assert to_sorted_tuples(
        LineFormat({"first": "string", "last": "string"}).records(lines_df),
        "first",
        "last",
    ) == sorted(pairs)


@pytest.mark.parametrize("attempts", [1, 2])
def test_rejects_file_with_more_than_ten_bad_lines(spark, store, attempts):
    valid_line = "TXN1" + "," * 19
    lines_df = create_lines_df(
        spark, [valid_line, valid_line, *["bad"] * 10], "kept.csv"
    )
    lines_df = lines_df.union(
        create_lines_df(spark, [valid_line, *[""] * 11], "no.csv")
    )
    for _ in range(attempts):
        ingest_posting_files(store, lines_df, number=1)
    assert to_sorted_tuples(store.table(POSTINGS).read(), "file_name", "line_no") == [
        ("kept.csv", 2),
        ("kept.csv", 3),
    ]
    assert store.table(BAD_LINES).read().count() == 21
    assert to_sorted_tuples(store.table(FILE_ERRORS).read()) == [
        ("no.csv", "File refused: 11 bad lines, the first at line 3.")
    ]


def test_reports_header_only_file(spark):
    assert to_sorted_tuples(LINE_FORMAT.verdicts(create_lines_df(spark, []))) == [
        ("a.csv", 0, 0, None, False)
    ]
