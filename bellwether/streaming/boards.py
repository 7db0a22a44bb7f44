"""Streaming jobs that maintain the latest price and share count for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bellwether.functions.money import rounded_change
from bellwether.operators.ingest import latest_records
from bellwether.operators.skew import prefilter_stored_rows
from bellwether.sources.pages import scrape_shares
from bellwether.sources.records import parse_records
from bellwether.sources.tables import BAR_RECORDS, PRICE_TYPE, QUOTE_PAGES, Table
from bellwether.sources.warehouse import Warehouse
from bellwether.streaming.runner import (
    FILES_PER_BATCH,
    read_file_stream,
    process_available,
)

_BAR_FIELDS = {
    "observation_date": "date",
    "received_at": "timestamp_ntz",
    "record_id": "bigint",
    "close_price": PRICE_TYPE,
}
_BAR_TYPE = f"struct<{', '.join(f'{column}: {data_type}' for column, data_type in _BAR_FIELDS.items())}>"

LATEST_PRICES = Table(
    "latest_prices",
    {
        "marketsymbol": "string",
        "observation_date": "date",
        "current_price": PRICE_TYPE,
        "prior_close_price": PRICE_TYPE,
        "change_price": PRICE_TYPE,
        "last_bars": f"array<{_BAR_TYPE}>",
    },
    key=("marketsymbol",),
    bookkeeping=("last_bars",),
)
LATEST_SHARE_COUNTS = Table(
    "latest_share_counts",
    {
        "symbol": "string",
        "shares_outstanding": "bigint",
        "page_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "page_count": "bigint",
        "failing": "boolean",
    },
    key=("symbol",),
)


def stream_latest_prices(
    spark: SparkSession,
    records_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each symbol's latest close, prior close and price change, with corrections applied."""
    warehouse = Warehouse.create(spark, output_dir)
    records_df = parse_records(
        read_file_stream(spark, BAR_RECORDS, records_dir, files_per_batch)
    )
    close_prices_df = records_df.filter("status = 'ok'").select(
        "marketsymbol", *_BAR_FIELDS
    )
    process_available(warehouse, "latest_prices", close_prices_df, _merge_prices)
    return warehouse.read(LATEST_PRICES).select(LATEST_PRICES.columns)


def stream_share_counts(
    spark: SparkSession,
    pages_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain each symbol's latest share count as pages arrive, and flag symbols whose latest scrape failed.

    This is a plain streaming aggregation: its state is one small row per symbol and does not grow over time.
    Each state partition costs a commit per batch, and the partition count is fixed by the first run.
    ``state_partitions=0`` uses one partition per core.
    """
    warehouse = Warehouse.create(spark, output_dir)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions",
        state_partitions or spark.sparkContext.defaultParallelism,
    )
    share_counts_df = (
        scrape_shares(
            read_file_stream(session, QUOTE_PAGES, pages_dir, files_per_batch)
        )
        .groupBy("symbol")
        .agg(
            F.expr(
                "max(if(status = 'ok', struct(fetched_at, page_id, shares_outstanding), NULL)) AS last_good"
            ),
            F.expr("max(struct(fetched_at, page_id)) AS last"),
            F.expr("count(*) AS page_count"),
        )
        .selectExpr(
            "symbol",
            "last_good.*",
            "page_count",
            "last.page_id IS DISTINCT FROM last_good.page_id AS failing",
        )
    )
    process_available(
        warehouse,
        "share_counts",
        share_counts_df,
        _store_share_counts,
        output_mode="update",
    )
    return warehouse.read(LATEST_SHARE_COUNTS)


def _store_share_counts(warehouse: Warehouse, changed: DataFrame) -> None:
    warehouse.upsert(LATEST_SHARE_COUNTS, changed)


def _merge_prices(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert the latest prices. State holds only each symbol's last two dates, as older ones cannot affect the result."""
    records, stored_df = prefilter_stored_rows(
        records, warehouse.read_before(LATEST_PRICES), ["marketsymbol"]
    )
    stored_bars_df = stored_df.selectExpr(
        "marketsymbol", "inline(last_bars)", "false AS arrived"
    )
    candidates_df = stored_bars_df.unionByName(
        records.selectExpr("*", "true AS arrived")
    )
    bars_df = latest_records(candidates_df, ["close_price", "arrived"])
    recency_window = Window.partitionBy("marketsymbol").orderBy(
        F.desc("observation_date")
    )
    updates_df = (
        bars_df.withColumn("position", F.row_number().over(recency_window))
        .filter("position <= 2")
        .groupBy("marketsymbol")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({', '.join(_BAR_FIELDS)})), false) AS last_bars"
            ),
            F.expr("bool_or(arrived) AS changed"),
        )
        .filter("changed")
        .selectExpr(
            "*",
            "last_bars[0].observation_date AS observation_date",
            "last_bars[0].close_price AS current_price",
            "get(last_bars, 1).close_price AS prior_close_price",
        )
    )
    price_change = rounded_change("current_price", "prior_close_price", PRICE_TYPE)
    warehouse.upsert(LATEST_PRICES, updates_df.withColumn("change_price", price_change))
