"""Detect bad ticks by distinguishing feed errors from genuine price moves.

An erroneous close is an outlier relative to the bars on *both* sides, or to its own bar's low-high range. A genuine
jump or a split persists at the new level, so it deviates from only one side and scores low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellwether.operators.bars import STOCK_SERIES, daily_bars
from bellwether.operators.listings import select_all_stocks

# A deviation of this many typical daily moves scores 0.5.
SCORE_MIDPOINT_MOVES = 8
# The prior for a stock's typical daily move, the prior's weight in days, and a floor on the estimate.
PRIOR_MOVE = 0.02
PRIOR_DAYS = 5
MIN_MOVE = 0.005
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826


def score_bad_ticks(observations: DataFrame, stocks: DataFrame) -> DataFrame:
    """Score each bar with a non-null close from 0 (valid) to 1 (certain error) and assign a ``verdict``.

    Deviations are scaled by the stock's ``typical_move``, a robust volatility estimate. It excludes days with no
    price change so that ordinary trades in a thinly traded stock are not flagged as errors.
    Error verdicts are ``not_positive``, ``spike`` (outlier close) and ``stray_price`` (outlier open, high or low).
    Other bars are ``level_shift`` (a large, persistent move), ``unconfirmed`` (a large move with no bars on one
    side to compare against, scored at most 0.5) or ``normal``.
    """
    date_window = STOCK_SERIES.by_date()
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_neighbour_median(direction: int) -> Column:
        """Return the median of the next three log prices in ``direction``, which tolerates one bad tick among them."""
        first, second, third = (
            F.lead("level", direction * offset).over(date_window)
            for offset in (1, 2, 3)
        )
        median = (
            first
            + second
            + third
            - F.greatest(first, second, third)
            - F.least(first, second, third)
        )
        return F.coalesce(median, first, second, third)

    def compute_abs_log_return(lag: int) -> Column:
        return F.abs(F.col("level") - F.lag("level", lag).over(date_window))

    log_prices = (
        daily_bars(observations)
        .filter("close_price IS NOT NULL")
        .withColumn("level", F.log("close_price"))
    )
    with_neighbours = log_prices.withColumns(
        {
            "before": compute_neighbour_median(-1),
            "after": compute_neighbour_median(1),
            "move": F.nullif(compute_abs_log_return(1), F.lit(0)),
            "jump": F.least(*map(compute_abs_log_return, (1, 2, 3))),
        }
    )
    num_moves = F.count("move").over(full_window)
    volatility = (
        F.coalesce(F.percentile("move", 0.5).over(full_window), F.lit(0))
        * _MAD_TO_STDDEV
    )
    typical_move = F.greatest(
        (volatility * num_moves + PRIOR_MOVE * PRIOR_DAYS) / (num_moves + PRIOR_DAYS),
        F.lit(MIN_MOVE),
    )

    def range_distance_sql(value: str, *bounds: str) -> str:
        return f"greatest({value} - greatest({', '.join(bounds)}), least({', '.join(bounds)}) - {value}, 0D)"

    price_deviations = (
        range_distance_sql(f"ln({field}_price)", "before", "level", "after")
        for field in ("open", "high", "low")
    )
    return (
        with_neighbours.withColumn("typical_move", typical_move)
        .join(select_all_stocks(stocks, "marketsymbol"), "stock_id", "left")
        .selectExpr(
            "*",
            f"{range_distance_sql('level', 'before', 'after')} / typical_move AS apart",
            f"greatest({', '.join(price_deviations)}) / typical_move AS stray",
            f"""before IS NOT NULL AND after IS NOT NULL
                OR {range_distance_sql("level", "ln(low_price)", "ln(high_price)")} > typical_move AS confirmed""",
            "least(open_price, high_price, low_price, close_price) <= 0 AS not_positive",
        )
        .selectExpr(
            "id",
            *STOCK_SERIES.day_key,
            "marketsymbol",
            "close_price",
            "exp(coalesce((before + after) / 2, before, after)) AS expected_close",
            "typical_move",
            f"if(not_positive, 1D, greatest({_error_probability_sql('apart')} * if(confirmed, 1, 0.5), {_error_probability_sql('stray')})) AS score",
            f"""CASE WHEN not_positive THEN 'not_positive'
                     WHEN apart > {SCORE_MIDPOINT_MOVES} AND confirmed THEN 'spike'
                     WHEN stray > {SCORE_MIDPOINT_MOVES} THEN 'stray_price'
                     WHEN apart > {SCORE_MIDPOINT_MOVES} THEN 'unconfirmed'
                     WHEN jump > typical_move * {SCORE_MIDPOINT_MOVES} THEN 'level_shift'
                     ELSE 'normal' END AS verdict""",
        )
    )


def _error_probability_sql(deviation: str) -> str:
    return f"(1 - 1 / (1 + pow({deviation} / {SCORE_MIDPOINT_MOVES}, 4)))"
