"""Bar feed monitoring: breakout alerts and hourly health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.functions.dates import start_of_hour
from bellwether.functions.symbols import extract_market
from bellwether.operators.listings import select_active_stocks
from bellwether.operators.skew import prefilter_stored_rows, salted_join
from bellwether.runtime import cached, run_concurrently
from bellwether.sources.months import get_date_range
from bellwether.sources.records import DELIVERY_SALT_EXPRS, parse_records
from bellwether.sources.tables import BAR_RECORDS, PRICE_TYPE, STOCKS, Table
from bellwether.sources.warehouse import Warehouse
from bellwether.streaming.runner import (
    FILES_PER_BATCH,
    read_file_stream,
    process_available,
)

LATE_AFTER_DAYS = 2

_HOURLY_KEY_FIELDS = {"window_start": "timestamp_ntz", "market": "string"}
_COUNT_COLUMNS = ("deliveries", "record_count", "invalid_count", "late_count")

BREAKOUT_ALERTS = Table(
    "breakout_alerts",
    {
        "record_id": "bigint",
        "stock_id": "bigint",
        "side": "string",
        "observation_date": "date",
        "price": PRICE_TYPE,
        "bound": PRICE_TYPE,
    },
    key=("record_id", "stock_id", "side"),
    monthly_by="observation_date",
    folded_writes=("append", "upsert"),
)
FEED_HEALTH = Table(
    "feed_health",
    {**_HOURLY_KEY_FIELDS, **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
    key=tuple(_HOURLY_KEY_FIELDS),
    monthly_by="window_start",
)
COUNTED_RECORDS = Table(
    "counted_records",
    {"record_id": "bigint", "window_start": "timestamp_ntz"},
    monthly_by="window_start",
    folded_writes=("append", "upsert"),
)


def stream_breakout_alerts(
    spark: SparkSession,
    input_dir: str,
    records_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert for each record whose high or low breaks out of its stock's stored 52-week range."""
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    records_df = parse_records(
        read_file_stream(spark, BAR_RECORDS, records_dir, files_per_batch)
    ).filter("status = 'ok'")
    price_ranges_df = records_df.select(
        "record_id", "marketsymbol", "observation_date", "high_price", "low_price"
    )
    process_available(warehouse, "breakout_alerts", price_ranges_df, _append_alerts)
    return warehouse.read(BREAKOUT_ALERTS)


def stream_feed_health(
    spark: SparkSession,
    records_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count deliveries, distinct records, invalid records and late bars per hour of receipt and market."""
    warehouse = Warehouse.create(spark, output_dir)
    deliveries_df = parse_records(
        read_file_stream(spark, BAR_RECORDS, records_dir, files_per_batch)
    ).select(
        "record_id",
        start_of_hour("received_at").alias("window_start"),
        extract_market().alias("market"),
        F.expr("status != 'ok' AS invalid"),
        F.expr(
            f"status = 'ok' AND datediff(CAST(received_at AS DATE), observation_date) >= {LATE_AFTER_DAYS} AS late"
        ),
    )
    process_available(
        warehouse, "feed_health", deliveries_df, _update_feed_health_counts
    )
    return warehouse.read(FEED_HEALTH)


def _append_alerts(warehouse: Warehouse, batch: DataFrame) -> None:
    with cached(batch) as records_df:
        bounds_df = select_active_stocks(
            warehouse.read(STOCKS),
            "marketsymbol",
            "high_price_52_weeks",
            "low_price_52_weeks",
        )
        unpivot_expr = """stack(2, 'high', high_price, high_price_52_weeks, 'low', low_price, low_price_52_weeks)
                   AS (side, price, bound)"""
        alerts_df = (
            salted_join(
                records_df, bounds_df, ["marketsymbol"], salt_by=DELIVERY_SALT_EXPRS
            )
            .selectExpr("record_id", "stock_id", "observation_date", unpivot_expr)
            .filter("if(side = 'high', price > bound, price < bound)")
            .distinct()
        )
        stored_df = warehouse.read_before(BREAKOUT_ALERTS, get_date_range(records_df))
        alerts_df, stored_df = prefilter_stored_rows(
            alerts_df, stored_df, ["record_id", "observation_date"]
        )
        warehouse.append(
            BREAKOUT_ALERTS,
            alerts_df.join(stored_df, list(BREAKOUT_ALERTS.key), "left_anti"),
        )


def _update_feed_health_counts(warehouse: Warehouse, batch: DataFrame) -> None:
    """Add a micro-batch to the hourly counts.

    Duplicates share the same ``received_at``, so deduplication only needs the ids counted in the batch's date range.
    """
    with cached(batch) as deliveries_df:
        date_range = get_date_range(deliveries_df, "window_start")
        seen_ids_df = warehouse.read_before(COUNTED_RECORDS, date_range).selectExpr(
            "record_id", "0L AS is_new"
        )
        delivery_counts_df = deliveries_df.groupBy(*deliveries_df.columns).count()
        records_df = delivery_counts_df.join(seen_ids_df, "record_id", "left").fillna(
            {"is_new": 1}
        )
        increments_df = records_df.selectExpr(
            *_HOURLY_KEY_FIELDS,
            "count",
            "is_new",
            "if(invalid, is_new, 0)",
            "if(late, is_new, 0)",
            "true",
        )
        totals_df = (
            warehouse.read_before(FEED_HEALTH, date_range)
            .selectExpr(*_HOURLY_KEY_FIELDS, *_COUNT_COLUMNS, "false AS arrived")
            .union(increments_df)
            .groupBy(*_HOURLY_KEY_FIELDS)
            .agg(
                *(F.expr(f"sum({column}) AS {column}") for column in _COUNT_COLUMNS),
                F.expr("bool_or(arrived) AS arrived"),
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(COUNTED_RECORDS, records_df.filter("is_new = 1")),
            lambda: warehouse.upsert(FEED_HEALTH, totals_df.filter("arrived")),
        )
