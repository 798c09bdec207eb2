"""Test row-level column expressions against plain Python equivalents."""

import hashlib
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import settings
from tillhouse.functions import dates, labels, numbers, parsing, text
from tillhouse.model import LINE_TOTAL, MONEY
from tillhouse.sources.literals import create_literal_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    def evaluate_expression(expression, rows, **columns):
        return [
            row[0]
            for row in create_literal_df(spark, columns, rows)
            .select(expression)
            .collect()
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_date_from_key_accepts_only_valid_dates_in_range(evaluate):
    def get_expected_date(year, month, day):
        try:
            return date(year, month, day) if 2000 <= year <= 2050 else None
        except ValueError:
            return None

    days = [
        (y, m, d)
        for y in (1999, 2000, 2023, 2024, 2050, 2051)
        for m in range(14)
        for d in (0, 1, 28, 29, 30, 31, 32)
    ]
    keys = [(y * 10000 + m * 100 + d,) for y, m, d in days]
    invalid_keys = [(None,), (0,), (-20240101,), (2**31 - 1,), (-(2**31),)]
    assert evaluate(dates.date_from_key("k"), keys + invalid_keys, k="int") == [
        get_expected_date(*day) for day in days
    ] + [None] * len(invalid_keys)


def test_century_years_are_leap_years_only_if_divisible_by_400(evaluate):
    is_valid = dates.is_date_key("k", date(1900, 1, 1), date(2100, 12, 31))
    assert evaluate(is_valid, [(19000229,), (20000229,), (21000229,)], k="int") == [
        False,
        True,
        False,
    ]


def test_calendar_names_in_portuguese(evaluate):
    attributes = dates.calendar_attributes("d", "pt")
    assert evaluate(attributes["nome_mes"], [("2024-03-02",), (None,)], d="date") == [
        "março",
        None,
    ]
    assert evaluate(attributes["nome_dia"], [("2024-03-02",), (None,)], d="date") == [
        "sábado",
        None,
    ]


def test_counts_minute_boundaries_crossed(evaluate):
    intervals = [
        ((2, 0, 59), (2, 1, 0)),
        ((2, 0, 0), (2, 0, 59)),
        ((2, 1, 0), (2, 0, 59)),
        ((1, 59, 0), (3, 0, 0)),
    ]
    rows = [
        [datetime(1969, 12, 31, *time) for time in interval] for interval in intervals
    ]
    assert evaluate(
        dates.count_minute_boundaries("a", "b"),
        rows,
        a="timestamp_ntz",
        b="timestamp_ntz",
    ) == [1, 0, -1, 61]


def test_quotients_round_half_to_even_exactly(evaluate):
    cases = [
        ("0.25", 2),
        ("0.27", 2),
        ("-0.25", 2),
        ("-0.27", 2),
        ("1.00", 3),
        ("-2.00", 3),
        ("1250000000.01", 10**10),
    ]
    expected = [
        Decimal(round(Fraction(total) * 100 / count)) / 100 for total, count in cases
    ]
    actual = evaluate(
        numbers.rounded_quotient("t", "n"),
        [*cases, ("1.00", 0)],
        t="decimal(38,2)",
        n="bigint",
    )
    assert actual == [*expected, None]


def test_amount_per_unit_is_identical_for_equal_unit_prices(evaluate):
    rows = [(Decimal("19.99") * quantity, quantity) for quantity in range(-5, 50)]
    assert set(
        evaluate(numbers.amount_per_unit(), rows, vl_total=LINE_TOTAL, qtde="int")
    ) == {19.99, None}


def test_attribute_hash_handles_nulls_dates_and_decimals(evaluate):
    actual = evaluate(
        text.attribute_hash("abcd"),
        [("é", None, "2020-01-02", "5")],
        a="string",
        b="string",
        c="date",
        d=MONEY,
    )
    assert actual == [hashlib.md5("é||2020-01-02|5.00".encode()).digest()]


def test_word_set_ignores_case_order_and_unicode_normalization_form(evaluate):
    rows = [("Cafe\N{COMBINING ACUTE ACCENT}-10, b_b CAFÉ",), ("...",), (None,)]
    assert evaluate(text.word_set("t"), rows, t="string") == [
        ["10", "b", "café"],
        [],
        None,
    ]
    assert evaluate(text.word_set("t"), [(None,)], t="string") == [None]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            "int",
            {" +7 ": 7, "-0": 0, "0" * 30 + "1": 1},
            ["", "7\n", "7\t", "7.0", "7e1", "７", "2147483648"],
        ),
        (
            MONEY,
            {"1.5": Decimal("1.50"), "-3": -3},
            [".5", "5.", "1,5", "1.234", "9" * 17, "NaN"],
        ),
        (
            "date",
            {"0001-01-01": date(1, 1, 1)},
            ["0000-01-01", "2023-02-29", "2024-6-1", "2024-06-01 00:00"],
        ),
    ],
)
def test_parsing_is_strict(evaluate, kind, good, bad):
    actual = evaluate(
        parsing.parse("t", kind), [(value,) for value in [*good, *bad]], t="string"
    )
    assert actual == [*good.values(), *[None] * len(bad)]


def test_severity_uses_unrounded_percentage(evaluate):
    rows = [(0, 0), (0, 10), (5, 100), (50_001, 1_000_000)]
    assert evaluate(labels.severity("f", "n", 5), rows, f="bigint", n="bigint") == [
        "OK",
        "OK",
        "ATENÇÃO",
        "CRÍTICO",
    ]


def test_bucketize_uses_inclusive_upper_bounds_and_puts_nulls_in_last_bucket(evaluate):
    bucket = labels.bucketize("v", [1, 3], ["low", "middle", "high"])
    assert evaluate(bucket, [(1,), (2,), (3,), (4,), (None,)], v="int") == [
        "low",
        "middle",
        "middle",
        "high",
        "high",
    ]
