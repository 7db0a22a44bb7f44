import json
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bellwether.functions import money, parsing, symbols


def evaluate_expression(spark, expression, values, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema)
        .coalesce(1)
        .select(expression)
        .collect()
    ]


def test_parse_price_requires_strict_decimal_format(spark):
    valid = {"7": "7", "007.50": "7.5", "99999999.9999": "99999999.9999"}
    invalid = [
        None,
        "",
        "1e3",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1.23456",
        "123456789",
        "１２",
        "NaN",
        "1,204.50",
    ]
    expected = [*map(Decimal, valid.values()), *[None] * len(invalid)]
    assert (
        evaluate_expression(spark, parsing.parse_price("x"), [*valid, *invalid])
        == expected
    )


def test_parse_count_accepts_at_most_eighteen_ascii_digits(spark):
    assert evaluate_expression(
        spark, parsing.parse_count("x"), ["9" * 18, "1" * 19, "1.0", "٣"]
    ) == [10**18 - 1, None, None, None]


def test_invalid_or_partial_dates_parse_to_null(spark):
    invalid = ["2023-02-29", "2024", "2024-2-9", "2024-02-29x", "2024-02-29 24:00:00"]
    date_strings = ["2024-02-29", "2024-02-29 23:59:59", *invalid]
    leap_day = date(2024, 2, 29)
    assert evaluate_expression(spark, parsing.parse_bar_date("x"), date_strings) == [
        leap_day,
        leap_day,
        *[None] * 5,
    ]
    assert evaluate_expression(
        spark, parsing.parse_date("x"), [*date_strings, "0000-01-01"]
    ) == [leap_day, *[None] * 7]


def test_market_cap_is_exact_truncated_and_null_on_overflow(spark):
    cases = [
        ("1.13", 100_000_000),
        ("0.9999", 1),
        ("-1.5", 3),
        ("99999999", 10**17),
        ("1", None),
    ]
    rows = [(Decimal(price), shares) for price, shares in cases]
    schema = "price decimal(18,4), shares bigint"
    assert evaluate_expression(
        spark, money.market_cap("price", "shares"), rows, schema
    ) == [113_000_000, 0, -4, None, None]
    assert evaluate_expression(
        spark, money.index_points("price * shares"), rows[:3], schema
    ) == [113, 0, 0]


def test_index_points_handle_market_cap_exceeding_64_bits(spark):
    rows = [(Decimal("1000.0001"), 10**17)]
    points = evaluate_expression(
        spark,
        money.index_points("price * shares"),
        rows,
        "price decimal(18,4), shares bigint",
    )
    assert points == [100_000_010_000_000]


def test_changes_round_half_to_even(spark):
    changes = [Decimal(text) for text in ("2.665", "2.675", "-2.665", "2.6651")]
    rounded = evaluate_expression(
        spark,
        money.rounded_change("x", "0", "decimal(18,4)"),
        changes,
        "x decimal(18,4)",
    )
    assert rounded == [Decimal(text) for text in ("2.66", "2.68", "-2.66", "2.67")]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**14), st.integers(1, 10**14)),
        min_size=20,
        max_size=40,
    )
)
def test_ratio_key_order_matches_exact_fractions(spark, tick_pairs):
    near_ties = [
        (num + step, num + step + 1) for num, _ in tick_pairs for step in (0, 1)
    ]
    pairs = [
        *tick_pairs,
        *near_ties,
        *((3 * num, 3 * denom) for num, denom in tick_pairs + near_ties),
    ]
    rows = [
        (Decimal(num).scaleb(-4), Decimal(denom).scaleb(-4)) for num, denom in pairs
    ]
    ranked_df = spark.createDataFrame(
        rows, "top decimal(18,4), bottom decimal(18,4)"
    ).withColumn(
        "rank",
        F.dense_rank().over(Window.orderBy(money.exact_ratio_key("top", "bottom"))),
    )
    fractions = sorted({Fraction(*pair) for pair in pairs})
    assert all(
        fractions[rank - 1] == Fraction(num) / Fraction(denom)
        for num, denom, rank in ranked_df.collect()
    )


def test_symbol_format_conversions(spark):
    assert evaluate_expression(
        spark, symbols.to_page_symbol("x"), ["AB-PR-A", "CD.B"]
    ) == ["AB.PR.A", "CD.B"]
    assert evaluate_expression(
        spark, symbols.extract_market("x"), [" m:A:B", "A", ":A"]
    ) == [" m", "", ""]
    assert evaluate_expression(
        spark, symbols.request_url("/q?s={symbol}&r=5%", "x"), ["M:É ~*"]
    ) == ["/q?s=M%3A%C3%89+%7E*&r=5%"]
    with pytest.raises(ValueError, match="placeholder"):
        symbols.request_url("/q", "x")
