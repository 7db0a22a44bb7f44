"""Views of the stock and index tables: active status, symbol lookups and display labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.functions.symbols import index_label, to_page_symbol, request_url
from bellwether.operators.skew import salted_join


def select_active_stocks(stocks: DataFrame, *columns: str) -> DataFrame:
    """Select ``stock_id`` and the given columns for active stocks."""
    return stocks.filter("NOT inactive").selectExpr("id AS stock_id", *columns)


def select_all_stocks(stocks: DataFrame, *columns: str) -> DataFrame:
    """Select ``stock_id`` and the given columns for all stocks, including inactive ones."""
    return stocks.selectExpr("id AS stock_id", *columns)


def select_active_indexes(indexes: DataFrame, *columns: str) -> DataFrame:
    """Select ``index_id`` and the given columns for active indexes."""
    return indexes.filter("NOT inactive").selectExpr("id AS index_id", *columns)


def to_stocks(
    per_symbol: DataFrame, listings: DataFrame, *symbol: str, keep_unknown: bool = False
) -> DataFrame:
    """Join each symbol's rows to every ``stock_id`` listed under it, salting symbols shared by many stocks."""
    return salted_join(
        listings,
        per_symbol,
        symbol,
        "right" if keep_unknown else "inner",
        salt_by=["stock_id"],
    )


def with_known_symbol(
    df: DataFrame,
    stocks: DataFrame,
    salt_by: Sequence[str],
    raw_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``known_symbol``: whether the row's ``marketsymbol`` exactly matches an active stock.

    If ``df`` is expensive to compute, pass its unparsed input as ``raw_df`` to detect skewed symbols there instead.
    """
    known_symbols = (
        select_active_stocks(stocks, "marketsymbol")
        .selectExpr("marketsymbol", "true AS known_symbol")
        .distinct()
    )
    flagged = salted_join(
        df, known_symbols, ["marketsymbol"], "left", salt_by=salt_by, sized_by=raw_df
    )
    return flagged.fillna({"known_symbol": False})


def build_display_labels(stocks: DataFrame, indexes: DataFrame) -> DataFrame:
    """Label each stock with its symbol and each index with its short and full name."""
    return stocks.selectExpr(
        "'stock' AS entity", "id", "symbol AS display_label", "inactive"
    ).union(indexes.select(F.lit("index"), "id", index_label(), "inactive"))


def build_request_manifest(
    stocks: DataFrame, daily_url: str, full_url: str, page_url: str
) -> DataFrame:
    """Build the list of requests for a fetcher. Each URL template has a ``{symbol}`` placeholder.

    Every active stock needs its recent history (``daily``) and its quote ``page``. The ``full`` history is
    requested once per market symbol, active or not, under its highest stock id.
    """

    def build_requests(
        listings: DataFrame, kind: str, symbol: Column, url_template: str
    ) -> DataFrame:
        requests = listings.select(
            F.lit(kind).alias("request_kind"),
            "stock_id",
            symbol.alias("request_symbol"),
        )
        return requests.withColumn("url", request_url(url_template, "request_symbol"))

    active_stocks = select_active_stocks(stocks, "marketsymbol", "symbol")
    symbols = stocks.groupBy("marketsymbol").agg(F.max("id").alias("stock_id"))
    return (
        build_requests(active_stocks, "daily", F.col("marketsymbol"), daily_url)
        .union(build_requests(symbols, "full", F.col("marketsymbol"), full_url))
        .union(build_requests(active_stocks, "page", to_page_symbol(), page_url))
    )


def compute_watchlist_coverage(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Match each watchlist line to a stock, preferring active ones, and flag duplicates of earlier lines in its list."""
    listings = stocks.groupBy("marketsymbol").agg(
        F.expr("if(bool_and(inactive), 'inactive', 'active') AS status"),
        F.expr("coalesce(max(id) FILTER (WHERE NOT inactive), max(id)) AS stock_id"),
    )
    first_lines = lines.groupBy("list_id", "marketsymbol").agg(
        F.min("line_number").alias("first_line")
    )
    with_first_line = salted_join(
        lines, first_lines, ["list_id", "marketsymbol"], salt_by=["line_number"]
    )
    return salted_join(
        with_first_line,
        listings,
        ["marketsymbol"],
        "left",
        salt_by=["list_id", "line_number"],
    ).selectExpr(
        "list_id",
        "line_number",
        "marketsymbol",
        "coalesce(status, 'unknown') AS status",
        "stock_id",
        "line_number > first_line AS repeated",
    )
