"""Data quality checks on stored values and the feed that cannot be expressed as schema constraints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.functions.dates import page_bar_date
from bellwether.functions.expressions import explode_matching_conditions
from bellwether.functions.symbols import to_page_symbol
from bellwether.operators.bars import STOCK_SERIES, daily_bars
from bellwether.operators.keys import latest_per_key
from bellwether.operators.listings import select_active_stocks, to_stocks
from bellwether.operators.skew import salted_join, split_by_bloom_filter
from bellwether.sources.tables import BAR_VALUE_FIELDS

BAR_QUALITY_CHECKS = {
    "no_date": "observation_date IS NULL",
    "missing_value": " OR ".join(f"{column} IS NULL" for column in BAR_VALUE_FIELDS),
    "not_positive": "least(open_price, high_price, low_price, close_price) <= 0",
    "negative_volume": "volume < 0",
    "high_below_low": "high_price < low_price",
    "outside_range": """low_price <= high_price
        AND (least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price)""",
}

# Maps each snapshot price column to its source bar column and derived market cap column.
_SNAPSHOT_PRICES = {
    "current_price": ("close_price", "market_cap"),
    "high_price": ("high_price", "high_market_cap"),
    "low_price": ("low_price", "low_market_cap"),
}


def find_invalid_bars(observations: DataFrame) -> DataFrame:
    """Return one row per observation and failed check in ``BAR_QUALITY_CHECKS``."""
    return observations.select(
        "id",
        explode_matching_conditions(BAR_QUALITY_CHECKS).alias("problem"),
        *STOCK_SERIES.day_key,
    )


def find_snapshot_drift(
    stocks: DataFrame, observations: DataFrame, as_of: date
) -> DataFrame:
    """Find active stocks' prices that differ from their latest bar up to ``as_of``, and inconsistent market caps."""
    latest_bars = (
        daily_bars(observations.filter(f"observation_date <= DATE '{as_of}'"))
        .groupBy("stock_id")
        .agg(
            *(
                F.expr(f"max_by({bar_column}, observation_date) AS bar_{bar_column}")
                for bar_column, _ in _SNAPSHOT_PRICES.values()
            )
        )
    )
    expected_exprs = {}
    for price_column, (bar_column, cap_column) in _SNAPSHOT_PRICES.items():
        cap_expr = f"{price_column} * shares_outstanding"
        expected_exprs |= {
            price_column: f"bar_{bar_column}",
            cap_column: f"if({cap_expr} < 0, ceil({cap_expr}), floor({cap_expr}))",
        }
    stack_args = (
        f"'{column}', CAST({column} AS DECIMAL(38,4)), CAST({expr} AS DECIMAL(38,4))"
        for column, expr in expected_exprs.items()
    )
    stack_expr = f"stack({len(expected_exprs)}, {', '.join(stack_args)})"
    return (
        select_active_stocks(stocks, "shares_outstanding", *expected_exprs)
        .join(latest_bars, "stock_id", "left")
        .selectExpr(
            "stock_id", f"{stack_expr} AS (column_name, stored_value, expected_value)"
        )
        .filter("stored_value IS DISTINCT FROM expected_value")
    )


def find_price_discrepancies(
    page_prices: DataFrame, observations: DataFrame, stocks: DataFrame, tolerance: float
) -> DataFrame:
    """Find active stocks' bars whose close is null or outside the relative ``tolerance`` of the page price.

    The page price for a date comes from the latest page with a parseable price fetched on the following day.
    """
    dated_prices = page_prices.filter("price IS NOT NULL").withColumn(
        "observation_date", page_bar_date()
    )
    active_stocks = select_active_stocks(stocks, "symbol").withColumn(
        "symbol", to_page_symbol()
    )
    return (
        latest_per_key(
            dated_prices,
            ["symbol", "observation_date"],
            ["fetched_at", "page_id"],
            ["price"],
        )
        .transform(to_stocks, active_stocks, "symbol")
        .join(daily_bars(observations), STOCK_SERIES.day_key)
        .filter(f"(abs(close_price - price) <= price * {tolerance}) IS NOT TRUE")
        .selectExpr(
            *STOCK_SERIES.day_key, "page_id", "close_price", "price AS page_price"
        )
    )


def find_compaction_losses(observations: DataFrame, compacted: DataFrame) -> DataFrame:
    """Find rows whose data is lost in compaction: undated rows (``no_date``) and conflicting duplicates (``conflict``)."""
    values_expr = f"struct({', '.join(BAR_VALUE_FIELDS)})"
    retained_bars = compacted.filter("conflicting").selectExpr(
        *STOCK_SERIES.day_key, f"{values_expr} AS kept"
    )
    candidates, _ = split_by_bloom_filter(
        observations.filter("observation_date IS NOT NULL"),
        retained_bars,
        STOCK_SERIES.day_key,
    )
    conflicts = salted_join(
        candidates, retained_bars, STOCK_SERIES.day_key, salt_by=["id"]
    ).filter(f"{values_expr} IS DISTINCT FROM kept")
    undated = observations.filter("observation_date IS NULL").withColumn(
        "reason", F.lit("no_date")
    )
    return undated.unionByName(
        conflicts.drop("kept").withColumn("reason", F.lit("conflict"))
    )


def find_heavy_hitter_symbols(records: DataFrame, min_fraction: float) -> DataFrame:
    """Find symbols that account for more than ``min_fraction`` of the records received on a day, with exact counts.

    Counts use map-side partial aggregation, which is most effective for the highest-volume symbols.
    The broadcast totals have one row per calendar day.
    """
    dated_records = records.selectExpr(
        "CAST(received_at AS DATE) AS received_date", "marketsymbol"
    )
    daily_totals = dated_records.groupBy("received_date").agg(
        F.expr("count(*) AS day_rows")
    )
    symbol_counts = dated_records.groupBy("received_date", "marketsymbol").agg(
        F.expr("count(*) AS estimated_rows")
    )
    return symbol_counts.join(F.broadcast(daily_totals), "received_date").filter(
        f"estimated_rows > day_rows * {min_fraction}"
    )
