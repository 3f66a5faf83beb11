from __future__ import annotations

from datetime import date, datetime

import pytest

from bankstrata.functions import changes, dates, money, text
from bankstrata.functions.sql import first_matching_label, literal, map_values
from tests.support import create_df, to_sorted_tuples


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(expr: str, data_type: str, inputs: list) -> list:
        df = create_df(
            spark, {"position": "int", "x": data_type}, list(enumerate(inputs))
        )
        return [value for _, value in to_sorted_tuples(df, "position", expr)]

    return evaluate_expr


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b",
        "${spark.app.name}",
        "line\nbreak",
        "é😀",
        "",
        7,
        date(1, 1, 1),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    ],
)
def test_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_only_spaces_are_trimmed(evaluate):
    inputs = [" A ", "   ", "", None, "\tA", "\u00a0"]
    assert evaluate(text.blank_to_null("x"), "string", inputs) == [
        "A",
        None,
        None,
        None,
        "\tA",
        "\u00a0",
    ]
    assert evaluate(text.is_missing("x"), "string", inputs) == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_null_key_is_invalid_but_not_a_prefix_violation(evaluate):
    inputs = ["ACC1", "acc1", None]
    assert evaluate(text.lacks_prefix("x", "ACC"), "string", inputs) == [
        False,
        True,
        None,
    ]
    assert evaluate(text.is_valid_key("x", "ACC"), "string", inputs) == [
        True,
        False,
        False,
    ]


def test_length_counts_code_points_and_ignores_trailing_spaces(evaluate):
    assert evaluate(text.stored_length("x"), "string", [" a  ", "😀", "e\u0301"]) == [
        2,
        1,
        2,
    ]


def test_full_name_keeps_separator_when_parts_are_null(evaluate):
    assert evaluate(text.full_name("x", "NULL"), "string", ["Ann", None]) == [
        "Ann ",
        " ",
    ]


def test_digits_to_int(evaluate):
    inputs = [" 00501 ", "12345-6789", "1234567890", "12\n", "+12", "١٢", "", None]
    assert evaluate(text.digits_to_int("x"), "string", inputs) == [501, *[None] * 7]


def test_repair_email_uses_given_domain(evaluate):
    # Synthetic email addresses.
    cases = {
        "ann@bank.test": "ann@bank.test",
        "ann@bank": "ann@bank.test",
        "annbank.test": "ann@bank.test",
        "ann elsewhere": "ann@elsewhere",
        "a@b.c   ": None,
        None: None,
    }
    assert evaluate(text.repair_email("x", "bank.test"), "string", list(cases)) == list(
        cases.values()
    )


def test_round_to_second_handles_session_timezone_dst_gap(evaluate):
    cases = {
        "2025-03-09 02:30:00.499999": "2025-03-09 02:30:00",
        "2025-03-09 02:30:00.5": "2025-03-09 02:30:01",
        "2024-12-31 23:59:59.5": "2025-01-01 00:00:00",
        "1899-01-01 00:00:00.7": "1899-01-01 00:00:01",
        None: None,
    }
    assert evaluate(dates.round_to_second("x"), "timestamp_ntz", list(cases)) == list(
        cases.values()
    )


def test_month_index_handles_year_rollover(evaluate):
    next_month_expr = dates.month_from_index(f"({dates.month_index('x')} + 1)")
    assert evaluate(next_month_expr, "date", ["2024-12-31", "2025-01-01"]) == [
        "2025-01-01",
        "2025-02-01",
    ]


def test_time_buckets_have_equal_width_across_unix_epoch(evaluate):
    timestamps = [
        "1969-12-31 23:55:00",
        "1969-12-31 23:59:59.9",
        "1970-01-01 00:00:00",
        "1970-01-01 00:05:00",
    ]
    buckets = evaluate(dates.time_bucket("x", 300), "timestamp_ntz", timestamps)
    assert [bucket - buckets[0] for bucket in buckets] == [0, 0, 1, 2]


def test_annuity_payment_requires_positive_rate(evaluate):
    payment_expr = money.to_money(money.annuity_payment("10000", "x", "12"))
    assert evaluate(payment_expr, "decimal(12,4)", ["12", "0", "-1", None]) == [
        "888.49",
        None,
        None,
        None,
    ]


def test_to_money_returns_null_on_overflow(evaluate):
    assert evaluate(
        money.to_money("x + x"), "decimal(18,2)", ["9999999999999999.99", "1"]
    ) == [None, "2.00"]


@pytest.mark.parametrize(
    ("kind", "empty", "other"),
    [
        ("string", "", " "),
        ("int", 0, 1),
        ("boolean", False, True),
        ("date", "1900-01-01", "2025-01-01"),
    ],
)
def test_has_changed_treats_null_as_type_default(spark, kind, empty, other):
    df = create_df(
        spark,
        {"n": "int", "x": kind, changes.was("x"): kind},
        [(1, None, empty), (2, None, other)],
    )
    assert to_sorted_tuples(df, "n", changes.has_changed("x", kind)) == [
        (1, False),
        (2, True),
    ]


def test_fingerprint_distinguishes_nulls_and_column_positions(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("", ""),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = create_df(spark, {"x": "string", "y": "string"}, pairs * 2)
    assert df.selectExpr(changes.fingerprint(["x", "y"])).distinct().count() == len(
        pairs
    )


def test_first_matching_label_and_map_values(evaluate):
    size_expr = first_matching_label(
        {"large": "x > 9", "medium": "x > 4"}, otherwise="small"
    )
    assert evaluate(size_expr, "int", [10, 5, None]) == ["large", "medium", "small"]
    assert evaluate(map_values("x", {1: "one"}), "int", [1, 2, None]) == [
        "one",
        None,
        None,
    ]
