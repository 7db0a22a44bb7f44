"""Index performance metrics and per-constituent attribution.

Stock series are computed once per stock before being joined to index memberships. Downstream sums always use
partial aggregation, so an index that holds every stock costs no more per task than any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellwether.functions.money import price_ratio
from bellwether.operators.bars import (
    INDEX_SERIES,
    STOCK_SERIES,
    daily_bars,
    log_returns,
    filter_positive_closes,
)
from bellwether.operators.index_levels import compute_bar_points
from bellwether.operators.listings import select_active_indexes, select_active_stocks
from bellwether.operators.memberships import join_series_to_indexes, join_to_indexes
from bellwether.operators.trading_days import forward_fill_bars, build_trading_calendar

BASE_LEVEL = 1000


def move_attribution(
    observations: DataFrame,
    stocks: DataFrame,
    memberships: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Compute each member's contribution, in points, to the change in its index between two dates."""
    points = (
        compute_bar_points(
            daily_bars(observations.filter(f"observation_date <= DATE '{end}'")), stocks
        )
        .groupBy("stock_id")
        .agg(
            F.expr(
                f"max_by(close_points, observation_date) FILTER (WHERE observation_date <= DATE '{start}') AS old"
            ),
            F.expr("max_by(close_points, observation_date) AS new"),
        )
    )
    return (
        join_to_indexes(points, memberships)
        .selectExpr(
            "index_id",
            "stock_id",
            "coalesce(old, 0) * copies AS start_points",
            "new * copies AS end_points",
        )
        .withColumn("contribution", F.expr("end_points - start_points"))
    )


def breadth(
    observations: DataFrame, stocks: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count advancing, declining and unchanged members per index and day, and compute the advance-decline line."""
    price_moves = (
        filter_positive_closes(observations)
        .filter("previous_close IS NOT NULL")
        .join(select_active_stocks(stocks), "stock_id")
        .selectExpr(
            *STOCK_SERIES.day_key,
            "close_price > previous_close AS rose",
            "close_price < previous_close AS fell",
        )
    )
    return (
        join_series_to_indexes(price_moves, memberships)
        .groupBy(*INDEX_SERIES.day_key)
        .agg(
            F.expr("count_if(rose) AS advancers"),
            F.expr("count_if(fell) AS decliners"),
            F.expr("count_if(NOT rose AND NOT fell) AS unchanged"),
        )
        .withColumn(
            "advance_decline_line",
            F.expr("sum(advancers - decliners)").over(INDEX_SERIES.by_date()),
        )
    )


def stale_points(
    observations: DataFrame, stocks: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Summarise the days on which part of an index's level comes from forward-filled prices."""
    points = compute_bar_points(daily_bars(observations), stocks).select(
        *STOCK_SERIES.day_key, "close_points"
    )
    stale_bars = forward_fill_bars(points, build_trading_calendar(observations)).filter(
        "bar_date < observation_date"
    )
    return (
        join_to_indexes(stale_bars, memberships)
        .groupBy(*INDEX_SERIES.day_key)
        .agg(
            F.expr("sum(copies) AS stale_members"),
            F.expr("sum(close_points * copies) AS stale_points"),
            F.expr("min(bar_date) AS oldest_bar_date"),
        )
    )


def chain_linked_levels(
    observations: DataFrame, stocks: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compute cap-weighted and equal-weighted levels by compounding daily growth from ``BASE_LEVEL``.

    Each day includes only members with a plausible return, so new listings and splits cause no discontinuity.
    """
    returns_with_caps = (
        log_returns(observations)
        .join(
            select_active_stocks(stocks, "shares_outstanding").filter(
                "shares_outstanding > 0"
            ),
            "stock_id",
        )
        .selectExpr(
            *STOCK_SERIES.day_key,
            "growth",
            "CAST(previous_close AS DOUBLE) * shares_outstanding AS previous_cap",
        )
    )
    growth_factors = (
        join_series_to_indexes(returns_with_caps, memberships)
        .groupBy(*INDEX_SERIES.day_key)
        .agg(
            F.expr("count(*) AS member_count"),
            F.expr("sum(previous_cap * growth) / sum(previous_cap) AS cap_weighted"),
            F.expr("avg(growth) AS equal_weighted"),
        )
    )
    level_cols = (
        (F.product(factor).over(INDEX_SERIES.by_date()) * BASE_LEVEL).alias(
            f"{factor}_level"
        )
        for factor in ("cap_weighted", "equal_weighted")
    )
    return growth_factors.select(*INDEX_SERIES.day_key, "member_count", *level_cols)


def period_returns(index_observations: DataFrame, indexes: DataFrame) -> DataFrame:
    """Compute each active index's month-end close and its monthly, year-to-date and twelve-month returns."""

    def prior_close_sql(period_expr: str, periods_back: int) -> str:
        return f"""max_by(close_value, month_start) OVER (PARTITION BY index_id ORDER BY {period_expr}
            RANGE BETWEEN UNBOUNDED PRECEDING AND {periods_back} PRECEDING)"""

    month = "year(month_start) * 12 + month(month_start)"
    bases = {
        "month": prior_close_sql(month, 1),
        "ytd": prior_close_sql("year(month_start)", 1),
        "year": prior_close_sql(month, 12),
    }
    return (
        filter_positive_closes(index_observations, INDEX_SERIES)
        .groupBy("index_id", F.expr("trunc(observation_date, 'month') AS month_start"))
        .agg(F.expr("max_by(close_value, observation_date) AS close_value"))
        .join(select_active_indexes(indexes), "index_id")
        .selectExpr(
            "*",
            *(f"{base_expr} AS {period}_base" for period, base_expr in bases.items()),
        )
        .select(
            "index_id",
            "month_start",
            "close_value",
            *(
                (price_ratio("close_value", f"{period}_base") - 1).alias(
                    f"{period}_return"
                )
                for period in bases
            ),
        )
    )


def count_traded_members(observations: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count the distinct members of each index that traded, per month and cumulatively.

    Flagging each stock's first month turns both distinct counts into plain sums, which are exact and cheaper
    than merging sketches.
    """
    traded_months = (
        observations.filter("observation_date IS NOT NULL AND volume > 0")
        .selectExpr("stock_id", "trunc(observation_date, 'month') AS month_start")
        .distinct()
        .selectExpr(
            "*",
            "month_start = min(month_start) OVER (PARTITION BY stock_id) AS is_first",
        )
    )
    return (
        join_to_indexes(traded_months, memberships)
        .groupBy("index_id", "month_start")
        .agg(
            F.expr("count(*) AS traded_stocks"),
            F.expr("count_if(is_first) AS first_timers"),
        )
        .withColumn(
            "traded_to_date",
            F.sum("first_timers").over(
                Window.partitionBy("index_id").orderBy("month_start")
            ),
        )
        .drop("first_timers")
    )
