"""Strict parsing of feed strings into prices, counts and dates.

A plain cast is too permissive: it accepts ``1e3``, padded or signed numbers, ``2024`` as a date and trailing junk.
Each parser takes a column name or SQL expression and returns null unless the entire string matches its format.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bellwether.functions.expressions import sql_text

PRICE_PATTERN = r"[0-9]{1,8}(?:\.[0-9]{1,4})?"
COUNT_PATTERN = r"[0-9]{1,18}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _if_full_match(expr: str, pattern: str, result_expr: str) -> str:
    anchored_pattern = sql_text(rf"\A{pattern}\z")
    return f"CASE WHEN {expr} RLIKE {anchored_pattern} THEN {result_expr} END"


def parse_price(expr: str) -> Column:
    """Parse an unsigned price with up to eight integer digits and four decimal places."""
    return F.expr(
        _if_full_match(expr, PRICE_PATTERN, f"try_cast({expr} AS DECIMAL(18,4))")
    )


def parse_count(expr: str) -> Column:
    """Parse an unsigned integer of up to 18 ASCII digits."""
    return F.expr(_if_full_match(expr, COUNT_PATTERN, f"try_cast({expr} AS BIGINT)"))


def parse_date_sql(expr: str) -> str:
    """Return the SQL for :func:`parse_date`, for use inside a SQL lambda."""
    return _if_full_match(expr, DATE_PATTERN, f"try_cast({expr} AS DATE)")


def parse_date(expr: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return F.expr(parse_date_sql(expr))


def parse_bar_date(expr: str, time_pattern: str = f" {TIME_PATTERN}") -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, discarding an optional time suffix."""
    return F.expr(
        _if_full_match(
            expr,
            f"{DATE_PATTERN}(?:{time_pattern})?",
            f"try_cast(left({expr}, 10) AS DATE)",
        )
    )


def parse_bar_values(exprs: Mapping[str, str]) -> dict[str, Column]:
    """Parse a bar's volume and prices, given a mapping from output column to source expression."""
    return {
        column: parse_count(expr) if column == "volume" else parse_price(expr)
        for column, expr in exprs.items()
    }


def trim_white_space(expr: str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.expr(f"btrim({expr}, {sql_text(_WHITE_SPACE)})")
