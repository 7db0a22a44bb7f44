"""Compute the beta and correlation of member stocks against their index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.models.vectors import build_return_vectors
from bellwether.operators.bars import INDEX_SERIES, STOCK_SERIES
from bellwether.operators.listings import select_active_stocks
from bellwether.operators.memberships import SERIES_FAN_OUT, join_to_indexes
from bellwether.operators.skew import salted_join
from bellwether.operators.trading_days import build_trading_calendar


def compute_member_beta(
    observations: DataFrame,
    index_observations: DataFrame,
    stocks: DataFrame,
    memberships: DataFrame,
    min_days: int,
) -> DataFrame:
    """Compute each active member's beta and correlation to its index, using days when both have a log return.

    Each series is joined as a single row holding an array. The arrays are exploded into daily rows only in the last
    stage, where they are aggregated before any shuffle.
    """
    calendar = build_trading_calendar(index_observations)
    stock_series = build_return_vectors(
        observations, calendar, STOCK_SERIES, "NULL"
    ).selectExpr("stock_id", "vector AS own")
    index_vectors = build_return_vectors(
        index_observations, calendar, INDEX_SERIES, "NULL"
    )
    index_series = index_vectors.selectExpr("index_id", "vector AS market")
    member_series = join_to_indexes(
        stock_series.join(select_active_stocks(stocks), "stock_id"), memberships
    )
    pairs = salted_join(
        member_series,
        index_series,
        ["index_id"],
        salt_by=["stock_id"],
        fan_out=SERIES_FAN_OUT,
        sized_by=memberships,
    )
    return (
        pairs.selectExpr(
            "index_id", "stock_id", "inline(arrays_zip(own, market)) AS (own, market)"
        )
        .filter("own IS NOT NULL AND market IS NOT NULL")
        .groupBy("index_id", "stock_id")
        .agg(
            F.expr("count(*) AS paired_days"),
            F.expr("try_divide(covar_pop(own, market), var_pop(market)) AS beta"),
            F.expr(
                "try_divide(covar_pop(own, market), sqrt(var_pop(own) * var_pop(market))) AS correlation"
            ),
        )
        .filter(f"paired_days >= {min_days}")
    )
