from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructField

from tests.rows import to_money, collect_tuples
from tillscope.functions import formatting, numbers
from tillscope.functions.formatting import translate
from tillscope.functions.parsing import COLUMN_DIGIT_LIMITS, parse
from tillscope.sources.schemas import DATE, DECIMAL_28_2, INT, LONG, MONEY, STRING


def test_ratio_rounds_half_away_from_zero_and_returns_null_for_zero_divisor(frames):
    pairs = [
        (to_money("2.01"), 2),
        (to_money("-2.01"), 2),
        (to_money("36.25"), 2),
        (to_money(1), 0),
    ]
    ratios = frames.of(pairs, a=DECIMAL_28_2, b=LONG).select(numbers.ratio("a", "b", 2))
    assert collect_tuples(ratios) == [
        (to_money("1.01"),),
        (to_money("-1.01"),),
        (to_money("18.13"),),
        (None,),
    ]


@given(
    st.lists(
        st.tuples(st.integers(-(10**8), 10**8), st.integers(1, 10**13)), min_size=20
    )
)
def test_ratio_avoids_double_rounding_just_below_half(frames, cases):
    # Use the whole-cent amount just below a rounding tie, with counts up to those of a very large table.
    pairs = [
        (Decimal(quotient * count + (count - 1) // 2) / 100, count)
        for quotient, count in cases
    ]
    ratios = frames.of(pairs, a=DECIMAL_28_2, b=LONG).select(numbers.ratio("a", "b", 2))
    with localcontext() as ctx:
        ctx.prec = 60
        expected = [
            ((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP),) for a, b in pairs
        ]
    assert collect_tuples(ratios) == expected


# The malformed values are synthetic.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            INT,
            {" 3 ": 3, "+02": 2, "-999999999": -999_999_999},
            ["", "2.0", "1000000000", "3\n", "\t3", "٣", "- 3", "n/a", None],
        ),
        (
            MONEY,
            {
                "4.505": to_money("4.51"),
                "-4.505": to_money("-4.51"),
                "4.504" + "9" * 60: to_money("4.50"),
            },
            ["4.", ".5", "12,50", "8.40d", "1e3", "NaN", "1" * 16],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2023-02-29",
                "2024-12",
                "0000-01-01",
                " 2024-01-01",
                "2024-1-01",
                "2024-01-01T00:00",
            ],
        ),
    ],
)
def test_parse_accepts_strict_formats_and_returns_null_otherwise(
    frames, kind, readable, unreadable
):
    raw_df = frames.of([(text,) for text in [*readable, *unreadable]], value=STRING)
    parsed = dict(
        collect_tuples(raw_df.select("value", parse(StructField("value", kind))))
    )
    assert parsed == readable | dict.fromkeys(unreadable)


def test_column_digit_limits_accept_max_int_and_return_null_on_overflow(frames):
    raw_df = frames.of([("2147483647",), ("2147483648",)], value=STRING)
    parsed = raw_df.select(parse(StructField("value", INT), COLUMN_DIGIT_LIMITS))
    assert collect_tuples(parsed) == [(2_147_483_647,), (None,)]


def test_formats_dollar_amounts_and_percentages(frames):
    amounts = [
        to_money(text) for text in ("1234.50", "-1234567.05", "2.50", "-0.40", "1200")
    ]
    formatted = frames.of(
        [(value,) for value in [*amounts, None]], value=DECIMAL_28_2
    ).select(
        formatting.dollars("value"),
        formatting.dollars("value", 2),
        formatting.format_with_unit("value", "%"),
    )
    assert collect_tuples(formatted) == [
        ("$1,235", "$1,234.5", "1234.5%"),
        ("$-1,234,567", "$-1,234,567.05", "-1234567.05%"),
        ("$3", "$2.5", "2.5%"),
        ("$0", "$-0.4", "-0.4%"),
        ("$1,200", "$1,200", "1200%"),
        (None, None, None),
    ]


def test_translate_falls_back_for_unknown_and_null_keys(frames):
    keys = frames.of([("a",), ("b",), (None,)], key=STRING)
    translated = keys.select(
        translate("key", {"a": "x"}, "other"), translate("key", {}, "none")
    )
    assert collect_tuples(translated) == [
        ("x", "none"),
        ("other", "none"),
        ("other", "none"),
    ]
