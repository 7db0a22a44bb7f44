"""Rolling 52-week highs and lows for every date in a price history.

Unlike closes, extremes use all stored rows for a day, including duplicates and revisions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.functions.dates import LOOKBACK_DAYS
from bellwether.operators.bars import STOCK_SERIES, SeriesSpec
from bellwether.runtime import partitioned_for_sorts

_BLOCK_DAYS = LOOKBACK_DAYS + 1


def compute_rolling_range(
    history: DataFrame, series: SeriesSpec = STOCK_SERIES
) -> DataFrame:
    """Compute each entity's 52-week high and low as of each observation date."""
    high_col = f"{series.high}_52_weeks"
    low_col = f"{series.low}_52_weeks"
    ranges = _compute_trailing_extremes(
        history, series, {high_col: ("max", series.high), low_col: ("min", series.low)}
    )
    return ranges.select(*series.day_key, high_col, low_col)


def compute_rolling_range_with_dates(
    history: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Like :func:`compute_rolling_range`, but include ``high_date`` and ``low_date``, using the latest date on ties."""

    def value_with_date_sql(value_expr: str) -> str:
        return f"if({value_expr} IS NULL, NULL, struct({value_expr} AS value, observation_date AS date))"

    # Take the max of the negated low so that ties resolve to the latest date for both highs and lows.
    extremes = {
        "high": ("max", value_with_date_sql(series.high)),
        "low": ("max", value_with_date_sql(f"-{series.low}")),
    }
    return _compute_trailing_extremes(history, series, extremes).selectExpr(
        *series.day_key,
        f"high.value AS {series.high}_52_weeks",
        f"-low.value AS {series.low}_52_weeks",
        "high.date AS high_date",
        "low.date AS low_date",
    )


def find_new_extremes(observations: DataFrame) -> DataFrame:
    """Find the days on which a stock sets a new 52-week high or low, excluding ties."""
    extremes = {
        "previous_high": ("max", "high_price"),
        "previous_low": ("min", "low_price"),
    }
    return (
        _compute_trailing_extremes(
            observations, STOCK_SERIES, extremes, include_today=False
        )
        .selectExpr(
            *STOCK_SERIES.day_key,
            """stack(2, 'high', high_price, previous_high, 'low', low_price, previous_low)
               AS (side, price, previous_extreme)""",
        )
        .filter("if(side = 'high', price > previous_extreme, price < previous_extreme)")
    )


def _compute_trailing_extremes(
    history: DataFrame,
    series: SeriesSpec,
    extremes: Mapping[str, tuple[str, str]],
    include_today: bool = True,
) -> DataFrame:
    """Compute daily highs and lows, plus a trailing 52-week column per (``max`` or ``min``, expression) pair.

    Spark rescans a sliding frame for every row, which would be 250 times the work here. Instead, dates are split into
    blocks as long as the window. Each window is then a prefix of the current block plus the suffix of the previous
    block at greater offsets, and both are running extremes. A block shares a window partition with its predecessor
    in one of two pairings, depending on its parity. All three sorts follow a single shuffle by entity. A task
    buffers its rows once per sort, so the partition count scales with the row count.
    """
    daily_ranges = (
        history.filter("observation_date IS NOT NULL")
        .groupBy(*series.day_key)
        .agg(F.max(series.high).alias(series.high), F.min(series.low).alias(series.low))
        .transform(partitioned_for_sorts, series.id, sized_by=history)
        .selectExpr(
            "*",
            f"floor(unix_date(observation_date) / {_BLOCK_DAYS}) AS block",
            f"pmod(unix_date(observation_date), {_BLOCK_DAYS}) AS day_offset",
        )
    )
    block_window = f"""PARTITION BY {series.id}, block ORDER BY day_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND {"CURRENT ROW" if include_today else "1 PRECEDING"}"""

    def trailing_extreme_sql(agg_func: str, value_expr: str) -> str:
        partial_exprs = [f"{agg_func}({value_expr}) OVER ({block_window})"]
        for parity in (0, 1):
            is_prior_block = f"pmod(block, 2) = {parity}"
            pair_window = f"""PARTITION BY {series.id}, shiftright(block + {parity}, 1) ORDER BY day_offset DESC, block DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"""
            partial_exprs.append(
                f"if({is_prior_block}, NULL, {agg_func}(if({is_prior_block}, {value_expr}, NULL)) OVER ({pair_window}))"
            )
        return f"{'greatest' if agg_func == 'max' else 'least'}({', '.join(partial_exprs)})"

    return daily_ranges.selectExpr(
        "*",
        *(
            f"{trailing_extreme_sql(*spec)} AS {name}"
            for name, spec in extremes.items()
        ),
    )
