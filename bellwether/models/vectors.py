"""Vector representations of return series, with one element per trading day.

The history scales with the number of stocks rather than days, so each vector stays small as the data grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.functions.expressions import evaluated_once
from bellwether.operators.bars import STOCK_SERIES, SeriesSpec, log_returns
from bellwether.operators.trading_days import build_trading_calendar
from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_RETURNS = 100


def build_return_vectors(
    history: DataFrame,
    calendar: DataFrame,
    series: SeriesSpec = STOCK_SERIES,
    fill_value: str = "0",
) -> DataFrame:
    """Build a ``vector`` and ``return_count`` per entity with a return in ``calendar``, using ``fill_value`` for gaps."""
    fill_expr = f"CAST({fill_value} AS DOUBLE)"
    gap_start = F.lag("day_number", 1, -1).over(series.by_date()) + 1
    return (
        log_returns(history, series)
        .join(F.broadcast(calendar), "observation_date")
        .withColumn("first_uncovered", gap_start)
        .withColumn("place", F.expr("explode(sequence(first_uncovered, day_number))"))
        .withColumn("value", F.expr(f"if(place = day_number, log_return, {fill_expr})"))
        .groupBy(series.id, "day_count")
        .agg(
            F.expr("count_if(place = day_number) AS return_count"),
            F.expr("sort_array(collect_list(struct(place, value))).value AS filled"),
        )
        .transform(
            evaluated_once,
            vector=F.expr(
                f"concat(filled, array_repeat({fill_expr}, day_count - size(filled)))"
            ),
        )
        .select(series.id, "return_count", "vector")
    )


def build_unit_vectors(
    observations: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build L2-normalised return vectors for stocks with at least ``min_returns`` returns, excluding zero vectors."""
    vectors = build_return_vectors(
        observations, build_trading_calendar(observations)
    ).filter(f"return_count >= {min_returns}")
    return (
        evaluated_once(vectors, length=F.sqrt(dot("vector", "vector")))
        .filter("length > 0")
        .selectExpr(
            "stock_id",
            "return_count",
            "transform(vector, value -> value / length) AS vector",
        )
    )


def dot(left: str, right: str) -> Column:
    """Return the dot product of two array columns of equal length."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector. Nulls become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
