"""Feed jobs: building fetch requests, validating responses, and parsing quote pages and documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.functions.dates import bar_date
from bellwether.operators import audits, ingest, listings
from bellwether.operators.skew import salted_join
from bellwether.plans.sample_dates import EXPORT_RUN_DATE, RUN_DATE
from bellwether.plans.common import REJECTED_PAGES, get_rejected_rows
from bellwether.runtime import checkpoint_rows, run_concurrently
from bellwether.sources import files, pages
from bellwether.sources.quotes import quotes_on
from bellwether.sources.records import parse_records
from bellwether.sources.tables import (
    BAR_RECORDS,
    BAR_VALUE_FIELDS,
    OBSERVATIONS,
    QUOTE_DOCUMENTS,
    QUOTE_PAGES,
    STOCKS,
    SYMBOL_LISTS,
    Table,
)
from bellwether.sources.warehouse import Warehouse, read_table, read_tables

REQUEST_MANIFEST = Table(
    "request_manifest",
    {
        "request_kind": "string",
        "stock_id": "bigint",
        "request_symbol": "string",
        "url": "string",
    },
)
SHARE_COUNTS = Table(
    "share_counts",
    {
        "page_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp_ntz",
        "shares_outstanding": "bigint",
    },
)
SYMBOLS_WITHOUT_QUOTE = Table(
    "symbols_without_quote", {"marketsymbol": "string", "stock_id": "bigint"}
)
SYMBOLS_WITHOUT_CLOSE = Table(
    "symbols_without_close", {"list_id": "bigint", "marketsymbol": "string"}
)
WATCHLIST_EXPORT = Table(
    "watchlist_export", {"export_line": "string"}, file_format="text"
)

EXPORT_DAYS_AGO = 2


def active_symbols(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the market symbol of every active stock, without deduplicating shared symbols."""
    return listings.select_active_stocks(
        read_table(spark, input_dir, STOCKS), "marketsymbol"
    )


def request_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    daily_url: str = "https://feed.example/query?function=TIME_SERIES_DAILY&symbol={symbol}&outputsize=compact",
    full_url: str = "https://feed.example/query?function=TIME_SERIES_DAILY&symbol={symbol}&outputsize=full",
    page_url: str = "https://pages.example/quote?symbol={symbol}",
) -> DataFrame:
    """Write the manifest of feed and page requests. The fetcher adds its own API key."""
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    requests = listings.build_request_manifest(
        warehouse.read(STOCKS), daily_url, full_url, page_url
    )
    return warehouse.replace(REQUEST_MANIFEST, requests)


def quote_json_day(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE, days_ago: int = 1
) -> DataFrame:
    """Extract each document's bar for one day, before retries are deduplicated or compared."""
    quotes = quotes_on(
        read_table(spark, input_dir, QUOTE_DOCUMENTS), bar_date(run_date, days_ago)
    )
    return quotes.filter("status = 'ok'").drop("status", "dates")


def records_to_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every delivered bar record into typed values with a validation status."""
    return parse_records(read_table(spark, input_dir, BAR_RECORDS))


def quote_document_triage(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each fetched document's validation status for the daily run and the date range it covers."""
    documents, stocks = read_tables(spark, input_dir, QUOTE_DOCUMENTS, STOCKS)
    quotes = quotes_on(documents, bar_date(run_date)).selectExpr(
        "document_id",
        "marketsymbol",
        "status",
        "coalesce(array_size(dates), 0) AS day_count",
        "array_min(dates) AS first_date",
        "array_max(dates) AS last_date",
    )
    return listings.with_known_symbol(quotes, stocks, ["document_id"], documents).drop(
        "marketsymbol"
    )


def collect_all_stock_quotes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    symbols_sql: str = "SELECT marketsymbol, id FROM {stocks}",
) -> DataFrame:
    """Return yesterday's latest quote for every known symbol, including inactive ones, with its highest stock id.

    ``symbols_sql`` selects ``marketsymbol`` and ``id`` from the table ``{stocks}``. Symbols without a valid
    quote are written to a report.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    selected_stocks = spark.sql(symbols_sql, stocks=warehouse.read(STOCKS))
    symbols = selected_stocks.groupBy("marketsymbol").agg(F.max("id").alias("stock_id"))
    quotes = quotes_on(warehouse.read(QUOTE_DOCUMENTS), bar_date(run_date)).filter(
        "status = 'ok'"
    )
    symbol_quotes = checkpoint_rows(
        symbols.join(ingest.latest_quotes(quotes), "marketsymbol", "left")
    )
    warehouse.replace(
        SYMBOLS_WITHOUT_QUOTE, symbol_quotes.filter("document_id IS NULL")
    )
    matched = symbol_quotes.filter("document_id IS NOT NULL")
    return matched.select(
        "marketsymbol", "stock_id", "document_id", "observation_date", *BAR_VALUE_FIELDS
    )


def export_watchlist_closes(
    spark: SparkSession,
    input_dir: str,
    lists_dir: str,
    output_dir: str | None = None,
    run_date: date = EXPORT_RUN_DATE,
) -> DataFrame:
    """Export ``symbol,date,close`` text lines for the symbols in a directory of watchlists.

    Uses the close from two days before the run date, taken from the latest document that has it and rounded
    half-even. Symbols without a close are written to a report.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    quotes = quotes_on(
        warehouse.read(QUOTE_DOCUMENTS), bar_date(run_date, EXPORT_DAYS_AGO)
    )
    closes = (
        ingest.latest_quotes(quotes.filter("close_price IS NOT NULL"), ["close_price"])
        .withColumn(
            "close_price", F.expr("CAST(bround(close_price, 2) AS DECIMAL(18,2))")
        )
        .withColumn(
            "export_line",
            F.expr("concat_ws(',', marketsymbol, observation_date, close_price)"),
        )
        .select("marketsymbol", "close_price", "export_line")
    )
    watchlists = checkpoint_rows(files.read_watchlists(spark, lists_dir).distinct())
    watchlist_closes = checkpoint_rows(
        salted_join(watchlists, closes, ["marketsymbol"], "left", salt_by=["list_id"])
    )
    exported = watchlist_closes.filter("close_price IS NOT NULL").select(
        "list_id", "marketsymbol", "close_price", "export_line"
    )
    run_concurrently(
        spark,
        lambda: warehouse.replace(WATCHLIST_EXPORT, exported),
        lambda: warehouse.replace(
            SYMBOLS_WITHOUT_CLOSE, watchlist_closes.filter("close_price IS NULL")
        ),
    )
    return exported


def watchlist_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match every watchlist line to the stock table, flagging inactive, unknown and duplicate symbols."""
    lines = files.split_watchlists(read_table(spark, input_dir, SYMBOL_LISTS))
    return listings.compute_watchlist_coverage(
        lines, read_table(spark, input_dir, STOCKS)
    )


def scrape_shares_outstanding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scrape the share count from every fetched page, store the counts and quarantine the pages without one."""
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    scraped = checkpoint_rows(pages.scrape_shares(warehouse.read(QUOTE_PAGES)))
    run_concurrently(
        spark,
        lambda: warehouse.replace(SHARE_COUNTS, scraped.filter("status = 'ok'")),
        lambda: warehouse.upsert(REJECTED_PAGES, get_rejected_rows(scraped)),
    )
    return scraped


def page_table_token(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scrape the share count from mobile pages by its token position in the detail table's text."""
    return pages.scrape_table_token(read_table(spark, input_dir, QUOTE_PAGES))


def page_price_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scrape the displayed price and price change from every fetched page."""
    return pages.scrape_price_change(read_table(spark, input_dir, QUOTE_PAGES)).drop(
        "fetched_at"
    )


def page_price_discrepancies(
    spark: SparkSession, input_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Find stored closes that differ from the price on the next day's quote page."""
    quote_pages, observations, stocks = read_tables(
        spark, input_dir, QUOTE_PAGES, OBSERVATIONS, STOCKS
    )
    return audits.find_price_discrepancies(
        pages.scrape_price_change(quote_pages), observations, stocks, tolerance
    )


def heavy_symbols(
    spark: SparkSession, input_dir: str, min_share: float = 0.02
) -> DataFrame:
    """Find the heavy-hitter symbols that account for a large share of each day's bar records."""
    return audits.find_heavy_hitter_symbols(
        read_table(spark, input_dir, BAR_RECORDS), min_share
    )
