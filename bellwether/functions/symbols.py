"""Symbol and name formatting for data sources and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOL_PLACEHOLDER = "{symbol}"


def to_page_symbol(symbol: str = "symbol") -> Column:
    """Convert a symbol to the quote page format by replacing every ``-`` with ``.``.

    The conversion is lossy, so joins with pages always convert the join key on the stock side.
    """
    return F.expr(f"replace({symbol}, '-', '.')")


def extract_market(market_symbol: str = "marketsymbol") -> Column:
    """Return the prefix before the first ``:``, or an empty string if there is no colon."""
    return F.expr(f"left({market_symbol}, instr({market_symbol}, ':') - 1)")


def request_url(template: str, symbol: str) -> Column:
    """Build a URL by replacing ``{symbol}`` in ``template`` with the form-encoded symbol."""
    if SYMBOL_PLACEHOLDER not in template:
        raise ValueError(f"The URL template has no {SYMBOL_PLACEHOLDER} placeholder.")
    return F.replace(F.lit(template), F.lit(SYMBOL_PLACEHOLDER), F.url_encode(symbol))


def index_label() -> Column:
    """Concatenate an index's short name and full name, separated by a space."""
    return F.concat_ws(" ", "short_name", "index_name")
