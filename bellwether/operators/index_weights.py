"""Current index holdings and weights, concentration metrics, and large-cap constituent selection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellwether.functions.money import market_cap
from bellwether.operators.bars import filter_positive_closes
from bellwether.operators.index_levels import stored_points
from bellwether.operators.listings import select_active_stocks
from bellwether.operators.skew import rank_in_groups, salted_join
from bellwether.runtime import checkpoint_rows


def compute_holdings(memberships: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute the index ``points`` of each member that has a market cap, counting duplicate memberships."""
    member_points = salted_join(
        memberships, stored_points(stocks), ["stock_id"], salt_by=["index_id"]
    )
    return member_points.selectExpr(
        "index_id", "stock_id", "close_points * copies AS points"
    )


def constituent_weights(holdings: DataFrame) -> DataFrame:
    """Compute each holding's weight (null if its index has no points) and its rank, largest first."""
    return _rank_by_points(holdings).selectExpr(
        *holdings.columns,
        "try_divide(points, group_amount) AS weight",
        "CAST(rank AS INT) AS weight_rank",
    )


def compute_concentration(holdings: DataFrame) -> DataFrame:
    """Compute each index's top-five weight, sum of squared weights (HHI), and holdings needed to reach 50% weight."""
    return (
        _rank_by_points(holdings.filter("points > 0"))
        .groupBy("index_id")
        .agg(
            F.expr("count(*) AS holdings"),
            F.expr("sum(points) AS total_points"),
            F.expr(
                "sum(points) FILTER (WHERE rank <= 5) / sum(points) AS top_five_weight"
            ),
            F.expr("sum(pow(points / group_amount, 2)) AS squared_weight_sum"),
            F.expr(
                "count_if(amount_before < group_amount - amount_before) AS holdings_to_half"
            ),
        )
    )


def capped_weights(holdings: DataFrame, max_weight: float) -> DataFrame:
    """Cap weights at ``max_weight`` and redistribute the excess pro rata across the other holdings.

    Each weight is ``min(max_weight, k * points)``. If the j largest holdings are capped, the rest need
    ``k = (1 - j * max_weight) / (their points)``, and the true k is the greatest of these candidates. Fewer than
    ``1 / max_weight`` holdings can be capped, so no iteration or full ranking is needed. An index with too few
    holdings to satisfy the cap is weighted equally.
    """
    if not 0 < max_weight < 1:
        raise ValueError("The weight limit must lie between 0 and 1.")
    max_capped = math.ceil(1 / max_weight) - 1
    positive_holdings = checkpoint_rows(holdings.filter("points > 0"))
    totals = positive_holdings.groupBy("index_id").agg(
        F.expr("count(*) AS holdings"), F.expr("sum(points) AS total")
    )
    rank_window = Window.partitionBy("index_id").orderBy(F.desc("points"), "stock_id")
    # Spark pushes the row_number limit down to each map task before the shuffle.
    top_holdings = positive_holdings.withColumn(
        "cut", F.row_number().over(rank_window)
    ).filter(f"cut <= {max_capped}")
    scale_factors = (
        top_holdings.withColumn("cut_points", F.sum("points").over(rank_window))
        .join(totals, "index_id")
        .groupBy("index_id", "holdings", "total")
        .agg(
            F.expr(
                f"greatest(1 / total, max(try_divide(1 - cut * {max_weight}D, total - cut_points))) AS k"
            )
        )
    )
    return salted_join(
        positive_holdings, scale_factors, ["index_id"], salt_by=["stock_id"]
    ).selectExpr(
        "index_id",
        "stock_id",
        "points / total AS raw_weight",
        f"if(holdings <= {max_capped}, 1 / holdings, least({max_weight}D, k * points)) AS capped_weight",
    )


def select_quarterly_members(
    observations: DataFrame, stocks: DataFrame, coverage_percent: int
) -> DataFrame:
    """Select the largest stocks per market and quarter that together cover ``coverage_percent`` of total market cap.

    A stock is a ``newcomer`` unless it was also selected in the immediately preceding quarter.
    """
    candidates = (
        filter_positive_closes(observations)
        .groupBy(
            "stock_id", F.expr("trunc(observation_date, 'quarter') AS quarter_start")
        )
        .agg(F.expr("max_by(close_price, observation_date) AS close_price"))
        .join(
            select_active_stocks(stocks, "market", "shares_outstanding").filter(
                "shares_outstanding > 0"
            ),
            "stock_id",
        )
        .select(
            "market",
            "quarter_start",
            "stock_id",
            market_cap("close_price").alias("market_cap"),
        )
    )
    order_cols = [F.desc("market_cap"), F.asc("stock_id")]
    ranked = rank_in_groups(
        candidates,
        ["market", "quarter_start"],
        order_cols,
        "CAST(market_cap AS DECIMAL(24,0))",
    )
    last_selected_quarter = F.lag("quarter_start").over(
        Window.partitionBy("stock_id").orderBy("quarter_start")
    )
    return ranked.filter(
        f"amount_before * 100 < group_amount * {coverage_percent}"
    ).select(
        *candidates.columns,
        F.expr("CAST(rank AS INT) AS cap_rank"),
        (~last_selected_quarter.eqNullSafe(F.add_months("quarter_start", -3))).alias(
            "newcomer"
        ),
    )


def _rank_by_points(holdings: DataFrame) -> DataFrame:
    return rank_in_groups(
        holdings, ["index_id"], [F.desc("points"), F.asc("stock_id")], "points"
    )
