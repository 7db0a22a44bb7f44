"""Shared job steps: reading memberships, appending bars with surrogate ids, and quarantining rejected input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bellwether.operators.bars import INDEX_SERIES, STOCK_SERIES, SeriesSpec
from bellwether.operators.keys import with_surrogate_ids
from bellwether.operators.listings import with_known_symbol
from bellwether.operators.memberships import get_active_memberships
from bellwether.sources.ids import highest_id
from bellwether.sources.records import DELIVERY_SALT_EXPRS
from bellwether.sources.tables import (
    INDEX_MEMBERS,
    INDEX_OBSERVATIONS,
    MARKET_INDEXES,
    OBSERVATIONS,
    Table,
)
from bellwether.sources.warehouse import Warehouse, read_tables

HISTORY_TABLE_BY_SERIES = {STOCK_SERIES: OBSERVATIONS, INDEX_SERIES: INDEX_OBSERVATIONS}

REJECTED_DOCUMENTS = Table(
    "rejected_documents",
    {
        "document_id": "bigint",
        "marketsymbol": "string",
        "observation_date": "date",
        "reason": "string",
    },
)
REJECTED_ENTRIES = Table(
    "rejected_entries",
    {
        "document_id": "bigint",
        "marketsymbol": "string",
        "entry_key": "string",
        "reason": "string",
    },
    key=("document_id", "entry_key"),
)
REJECTED_PAGES = Table(
    "rejected_pages",
    {
        "page_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp_ntz",
        "reason": "string",
    },
    key=("page_id",),
)
REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
        "marketsymbol": "string",
        "reason": "string",
    },
    key=("record_id",),
)


def read_memberships(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the distinct memberships of the active indexes in a data directory."""
    return get_active_memberships(
        *read_tables(spark, input_dir, MARKET_INDEXES, INDEX_MEMBERS)
    )


def append_bars(warehouse: Warehouse, series: SeriesSpec, bars: DataFrame) -> DataFrame:
    """Assign surrogate ids to new bars, append them to the history, and return them as stored."""
    table = HISTORY_TABLE_BY_SERIES[series]
    bars_with_ids = with_surrogate_ids(
        bars, highest_id(warehouse, table), series.day_key
    )
    return warehouse.append(table, bars_with_ids).select(table.columns)


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that a parser rejected, with ``status`` renamed to ``reason``."""
    return parsed.filter("status != 'ok'").withColumnRenamed("status", "reason")


def quarantine(warehouse: Warehouse, table: Table, rejected: DataFrame) -> None:
    """Upsert rejected rows into a quarantine table, deduplicated by the table's key."""
    warehouse.upsert(
        table, rejected.select(table.columns).dropDuplicates(list(table.key))
    )


def quarantine_records(
    warehouse: Warehouse, records: DataFrame, stocks: DataFrame
) -> None:
    """Quarantine the parsed records that are invalid or match no active stock, deduplicated by record id."""
    rejected = (
        with_known_symbol(records, stocks, DELIVERY_SALT_EXPRS)
        .filter("status != 'ok' OR NOT known_symbol")
        .selectExpr(
            "record_id",
            "received_at",
            "marketsymbol",
            "if(status = 'ok', 'unknown_stock', status) AS reason",
        )
    )
    quarantine(warehouse, REJECTED_RECORDS, rejected)
