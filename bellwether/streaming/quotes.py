"""Streaming jobs that maintain daily bars and market caps from quote documents, bar records and quote pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.functions.dates import page_bar_date
from bellwether.functions.money import market_cap
from bellwether.functions.symbols import to_page_symbol
from bellwether.operators.bars import STOCK_SERIES
from bellwether.operators.ingest import SYMBOL_DAY
from bellwether.operators.keys import get_first_per_key
from bellwether.operators.listings import select_active_stocks, to_stocks
from bellwether.operators.skew import prefilter_stored_rows
from bellwether.plans.common import REJECTED_ENTRIES, get_rejected_rows
from bellwether.runtime import cached, run_concurrently
from bellwether.sources.months import get_date_range
from bellwether.sources.pages import scrape_shares
from bellwether.sources.quotes import quote_entries
from bellwether.sources.records import parse_records
from bellwether.sources.tables import (
    BAR_RECORDS,
    BAR_VALUE_FIELDS,
    PRICE_TYPE,
    QUOTE_DOCUMENTS,
    QUOTE_PAGES,
    STOCKS,
    Table,
)
from bellwether.sources.warehouse import Warehouse
from bellwether.streaming.runner import (
    FILES_PER_BATCH,
    read_file_stream,
    process_available,
)

QUOTED_BARS = Table(
    "quoted_bars",
    {
        "marketsymbol": "string",
        "observation_date": "date",
        "document_id": "bigint",
        **BAR_VALUE_FIELDS,
    },
    key=tuple(SYMBOL_DAY),
    monthly_by="observation_date",
)
# A row is written as soon as either its record or its page arrives; market_cap is null until both have.
LIVE_MARKET_CAPS = Table(
    "live_market_caps",
    {
        "stock_id": "bigint",
        "observation_date": "date",
        "record_id": "bigint",
        "page_id": "bigint",
        "close_price": PRICE_TYPE,
        "shares_outstanding": "bigint",
        "market_cap": "bigint",
        "received_at": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
    },
    key=tuple(STOCK_SERIES.day_key),
    bookkeeping=("received_at", "fetched_at"),
    monthly_by="observation_date",
)

# Structs compare field by field, so max() selects the latest record or page.
_RECORD_STRUCT = "struct(received_at, record_id, close_price) AS record"
_PAGE_STRUCT = "struct(fetched_at, page_id, shares_outstanding) AS page"


def stream_quote_ingest(
    spark: SparkSession,
    documents_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse incoming quote documents into bars, deduplicating by symbol and date and keeping the lowest document id."""
    warehouse = Warehouse.create(spark, output_dir)
    documents_df = read_file_stream(
        spark, QUOTE_DOCUMENTS, documents_dir, files_per_batch
    )
    process_available(warehouse, "quote_ingest", documents_df, _merge_documents)
    return warehouse.read(QUOTED_BARS)


def stream_live_market_caps(
    spark: SparkSession,
    input_dir: str,
    records_dir: str,
    pages_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute each active stock's daily market cap once its bar and next-day page have arrived, in either order.

    Later records and pages correct the value. A stream-stream join would emit every combination of their versions.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    records_df = parse_records(
        read_file_stream(spark, BAR_RECORDS, records_dir, files_per_batch)
    ).filter("status = 'ok'")
    pages_df = scrape_shares(
        read_file_stream(spark, QUOTE_PAGES, pages_dir, files_per_batch)
    ).filter("status = 'ok'")
    bars_df = records_df.selectExpr(
        "'record' AS source",
        "marketsymbol AS spelling",
        "observation_date",
        _RECORD_STRUCT,
    )
    share_counts_df = pages_df.withColumn(
        "observation_date", page_bar_date()
    ).selectExpr(
        "'page' AS source", "symbol AS spelling", "observation_date", _PAGE_STRUCT
    )
    updates_df = bars_df.unionByName(share_counts_df, allowMissingColumns=True)
    process_available(warehouse, "live_market_caps", updates_df, _merge_market_caps)
    market_caps_df = warehouse.read(LIVE_MARKET_CAPS).select(LIVE_MARKET_CAPS.columns)
    return market_caps_df.filter("record_id IS NOT NULL AND page_id IS NOT NULL")


def _merge_documents(warehouse: Warehouse, documents: DataFrame) -> None:
    with cached(quote_entries(documents)) as entries_df:
        run_concurrently(
            warehouse.spark,
            partial(_merge_entries, warehouse, entries_df.filter("status = 'ok'")),
            partial(warehouse.append, REJECTED_ENTRIES, get_rejected_rows(entries_df)),
        )


def _merge_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    deduplicated_df = get_first_per_key(
        entries, SYMBOL_DAY, "document_id", BAR_VALUE_FIELDS
    )
    deduplicated_df, stored_df = prefilter_stored_rows(
        deduplicated_df,
        warehouse.read_before(QUOTED_BARS, get_date_range(entries)),
        SYMBOL_DAY,
    )
    joined_df = deduplicated_df.join(
        stored_df.selectExpr(*SYMBOL_DAY, "document_id AS stored_id"),
        SYMBOL_DAY,
        "left",
    )
    warehouse.upsert(
        QUOTED_BARS, joined_df.filter("stored_id IS NULL OR document_id < stored_id")
    )


def _merge_market_caps(warehouse: Warehouse, batch: DataFrame) -> None:
    with cached(batch) as updates_df:
        symbol_lookup_df = (
            select_active_stocks(warehouse.read(STOCKS), "marketsymbol", "symbol")
            .withColumn("symbol", to_page_symbol())
            .selectExpr(
                "stock_id",
                "stack(2, 'record', marketsymbol, 'page', symbol) AS (source, spelling)",
            )
        )
        latest_exprs = [F.max("record").alias("record"), F.max("page").alias("page")]
        latest_updates_df = updates_df.groupBy(
            "source", "spelling", "observation_date"
        ).agg(*latest_exprs)
        incoming_df = to_stocks(
            latest_updates_df, symbol_lookup_df, "source", "spelling"
        )
        incoming_df, stored_df = prefilter_stored_rows(
            incoming_df,
            warehouse.read_before(LIVE_MARKET_CAPS, get_date_range(updates_df)),
            STOCK_SERIES.day_key,
        )
        merged_df = (
            stored_df.selectExpr(
                *STOCK_SERIES.day_key, _RECORD_STRUCT, _PAGE_STRUCT, "false AS arrived"
            )
            .union(
                incoming_df.selectExpr(*STOCK_SERIES.day_key, "record", "page", "true")
            )
            .groupBy(*STOCK_SERIES.day_key)
            .agg(*latest_exprs, F.bool_or("arrived").alias("arrived"))
            .filter("arrived")
            .select(*STOCK_SERIES.day_key, "record.*", "page.*")
        )
        warehouse.upsert(
            LIVE_MARKET_CAPS,
            merged_df.withColumn("market_cap", market_cap("close_price")),
        )
