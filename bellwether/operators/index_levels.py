"""Index levels: the sum of the members' market caps in whole millions, called *points*.

There is no index divisor. Missing member prices are forward-filled, duplicate memberships each count,
and an index opens at its previous close even when that lies outside the day's low and high.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.functions.expressions import all_not_null
from bellwether.functions.money import index_points
from bellwether.operators.bars import INDEX_SERIES, STOCK_SERIES, daily_bars
from bellwether.operators.listings import select_active_indexes, select_active_stocks
from bellwether.operators.memberships import join_series_to_indexes
from bellwether.operators.skew import salted_join
from bellwether.operators.snapshots import close_before
from bellwether.operators.trading_days import (
    build_calendar_from_dates,
    forward_fill_bars,
    collect_distinct_dates,
)
from bellwether.sources.tables import INDEX_BAR_FIELDS, INDEX_LEVEL_TYPE

# Maps each index bar field to its source market cap column.
CAP_COLUMNS = {
    "high": "high_market_cap",
    "low": "low_market_cap",
    "close": "market_cap",
}


def stored_points(stocks: DataFrame) -> DataFrame:
    """Compute ``high_points``, ``low_points`` and ``close_points`` for active stocks with all three market caps."""
    stocks_with_caps = select_active_stocks(stocks, *CAP_COLUMNS.values()).filter(
        all_not_null(CAP_COLUMNS.values())
    )
    return stocks_with_caps.select(
        "stock_id",
        *(
            index_points(cap_column).alias(f"{field}_points")
            for field, cap_column in CAP_COLUMNS.items()
        ),
    )


def current_levels(members: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each index's high, low and close from the stored market caps, even if they are stale.

    Indexes with no active member that has all three market caps are omitted.
    """
    level_exprs = (
        F.expr(f"try_cast(sum({field}_points) AS {INDEX_LEVEL_TYPE}) AS {field}_value")
        for field in CAP_COLUMNS
    )
    return (
        salted_join(members, stored_points(stocks), ["stock_id"], salt_by=["id"])
        .groupBy("index_id")
        .agg(*level_exprs)
    )


def build_new_index_bars(
    indexes: DataFrame,
    members: DataFrame,
    stocks: DataFrame,
    index_observations: DataFrame,
    bar_date: date,
) -> DataFrame:
    """Build a bar on ``bar_date`` for each active index that has a level and no existing bar on that date."""
    existing_ids = (
        index_observations.filter(f"observation_date = DATE '{bar_date}'")
        .select("index_id")
        .distinct()
    )
    bar_exprs = (
        f"{close_before(INDEX_SERIES, bar_date)} AS open_value",
        f"DATE '{bar_date}' AS observation_date",
    )
    return (
        select_active_indexes(indexes, *bar_exprs)
        .join(existing_ids, "index_id", "left_anti")
        .join(current_levels(members, stocks), "index_id")
        .select(*INDEX_BAR_FIELDS)
    )


def compute_bar_points(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add the stored share count and high, low and close points to active stocks' bars, dropping any with null inputs."""
    shares = select_active_stocks(stocks, "shares_outstanding").filter(
        "shares_outstanding IS NOT NULL"
    )
    return (
        bars.filter(all_not_null(f"{field}_price" for field in CAP_COLUMNS))
        .join(shares, "stock_id")
        .withColumns(
            {
                f"{field}_points": index_points(f"{field}_price * shares_outstanding")
                for field in CAP_COLUMNS
            }
        )
    )


def compute_stock_deltas(bar_points: DataFrame) -> DataFrame:
    """Compute the change in points from each stock's previous bar. The first bar's delta is measured from zero."""
    delta_exprs = (
        f"{field}_points - lag({field}_points, 1, 0) {STOCK_SERIES.over_dates} AS {field}_step"
        for field in CAP_COLUMNS
    )
    return bar_points.selectExpr(*STOCK_SERIES.day_key, *delta_exprs)


def compute_index_deltas(stock_deltas: DataFrame, memberships: DataFrame) -> DataFrame:
    """Sum member deltas per index and date, weighted by the number of times each member is listed."""
    sum_exprs = (
        F.expr(f"sum({field}_step * copies) AS {field}_step") for field in CAP_COLUMNS
    )
    return (
        join_series_to_indexes(stock_deltas, memberships)
        .groupBy(*INDEX_SERIES.day_key)
        .agg(*sum_exprs)
    )


def levels_from_deltas(deltas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build index bars as the running sum of ``deltas`` for every trading day from each index's first delta onward.

    Deltas must fall on trading days. A day without a delta opens at its own close, so forward-filled rows need no sort.
    """
    running_sums = (
        f"sum({field}_step) {INDEX_SERIES.over_dates} AS {field}"
        for field in CAP_COLUMNS
    )
    levels = deltas.selectExpr(*INDEX_SERIES.day_key, *running_sums).withColumn(
        "open", F.lag("close").over(INDEX_SERIES.by_date())
    )
    return (
        forward_fill_bars(levels, calendar, INDEX_SERIES)
        .withColumn("open", F.expr("if(observation_date = bar_date, open, close)"))
        .selectExpr(
            *INDEX_SERIES.day_key,
            *(
                f"try_cast({field} AS {INDEX_LEVEL_TYPE}) AS {field}_value"
                for field in ("open", *CAP_COLUMNS)
            ),
        )
    )


def replay_index_bars(
    observations: DataFrame, stocks: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Recompute the bars that daily runs over the full history would produce with current members and share counts.

    Points are integers, so an index's level is exactly the running sum of its members' deltas. This
    forward-fills prices over missing days without materialising a row for every stock and date.
    """
    stock_deltas = compute_stock_deltas(
        compute_bar_points(daily_bars(observations), stocks)
    )
    calendar = build_calendar_from_dates(
        observations.sparkSession, collect_distinct_dates(observations)
    )
    return levels_from_deltas(compute_index_deltas(stock_deltas, memberships), calendar)


def reconcile_index_bars(
    replayed_bars: DataFrame, index_observations: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Compare active indexes' stored bars with a replay and report mismatches as ``missing``, ``extra`` or ``differs``."""
    levels_expr = "struct(close_value, high_value, low_value)"
    stored_bars = daily_bars(index_observations, INDEX_SERIES).join(
        select_active_indexes(indexes), "index_id"
    )
    return (
        stored_bars.selectExpr(*INDEX_SERIES.day_key, f"{levels_expr} AS stored")
        .join(
            replayed_bars.selectExpr(
                *INDEX_SERIES.day_key, f"{levels_expr} AS replayed"
            ),
            INDEX_SERIES.day_key,
            "full",
        )
        .filter("stored IS DISTINCT FROM replayed")
        .selectExpr(
            *INDEX_SERIES.day_key,
            "CASE WHEN stored IS NULL THEN 'missing' WHEN replayed IS NULL THEN 'extra' ELSE 'differs' END AS status",
            "stored.close_value AS stored_close",
            "replayed.close_value AS replayed_close",
            f"try_cast(replayed.close_value - stored.close_value AS {INDEX_LEVEL_TYPE}) AS difference",
        )
    )
