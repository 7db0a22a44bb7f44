"""Exact arithmetic on prices, market caps and index points.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAP_PER_POINT = 1_000_000


def market_cap(price: str, shares: str = "shares_outstanding") -> Column:
    """Return price times shares, truncated toward zero, or null on overflow.

    Uses decimal arithmetic: in floating point, 1.13 times 100,000,000 truncates one too low and loses an index point.
    """
    return F.expr(f"try_cast({price} * {shares} AS BIGINT)")


def market_caps(close: str = "close_price") -> dict[str, Column]:
    """The three caps of a row that has a close, ``high_price``, ``low_price`` and ``shares_outstanding``."""
    return {
        "market_cap": market_cap(close),
        "high_market_cap": market_cap("high_price"),
        "low_market_cap": market_cap("low_price"),
    }


def index_points(cap: str) -> Column:
    """Convert a market cap to whole millions. Each constituent is truncated before the index total is summed.

    Only caps that overflow 64 bits fall back to slower decimal arithmetic, which raises if the points also overflow.
    """
    decimal_fallback = (
        f"CAST(({cap} - ({cap}) % {CAP_PER_POINT}) / {CAP_PER_POINT} AS BIGINT)"
    )
    return F.expr(
        f"coalesce(try_cast({cap} AS BIGINT) div {CAP_PER_POINT}, {decimal_fallback})"
    )


def rounded_change(new: str, old: str, data_type: str) -> Column:
    """Return the exact difference rounded half-even to two decimal places, or null on overflow."""
    return F.expr(f"try_cast(bround({new} - {old}, 2) AS {data_type})")


def _price_to_ticks(price: str) -> str:
    """Convert a price to ticks of 0.0001. Doubles represent the tick count exactly for prices below 10^11."""
    return f"rint(CAST({price} AS DOUBLE) * 10000)"


def price_ratio(price: str, base_price: str) -> Column:
    """Return ``price / base_price`` as a double. Equivalent fractions give identical results."""
    return F.expr(f"{_price_to_ticks(price)} / {_price_to_ticks(base_price)}")


def exact_ratio_key(price: str, base_price: str) -> Column:
    """Build a sort key that orders ratios of positive prices by their exact value.

    Uses long division to about 100 fractional bits. The remainder of two doubles is always exact, so this
    avoids decimal arithmetic, which is many times slower.
    """
    numerator = _price_to_ticks(price)
    denominator = _price_to_ticks(base_price)
    scaled_remainder = f"({numerator} % {denominator} * {2**48}D)"
    return F.expr(f"""struct(
            ({numerator} - {numerator} % {denominator}) / {denominator} AS whole,
            rint(({scaled_remainder} - {scaled_remainder} % {denominator}) / {denominator}) AS first_places,
            {scaled_remainder} % {denominator} / {denominator} AS later_places)""")
