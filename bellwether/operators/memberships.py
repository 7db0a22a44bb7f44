"""Index memberships and joins from stock data to indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.operators.listings import select_active_indexes
from bellwether.operators.skew import salted_join

# Estimated join fan-out per membership: the order of magnitude of the number of days in a series.
SERIES_FAN_OUT = 100


def get_active_memberships(indexes: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct (``index_id``, ``stock_id``) pairs of active indexes, with their row count as ``copies``."""
    active_members = salted_join(
        members,
        select_active_indexes(indexes),
        ["index_id"],
        "left_semi",
        salt_by=["id"],
    )
    return active_members.groupBy("index_id", "stock_id").agg(
        F.expr("count(*) AS copies")
    )


def join_to_indexes(stock_rows: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join each stock's rows to every index that holds it, salting widely held stocks to avoid skew."""
    return salted_join(
        memberships,
        stock_rows,
        ["stock_id"],
        salt_by=["index_id"],
        fan_out=SERIES_FAN_OUT,
    )


def join_series_to_indexes(
    series: DataFrame, memberships: DataFrame, needed: str = "true"
) -> DataFrame:
    """Apply :func:`join_to_indexes` to one row per stock and date, partitioned for aggregation by index and date.

    Aggregating directly after a join on stock would make each task keep a total for every day of every index that
    holds any of its stocks. Instead, the series are packed into one row per stock and quarter and shuffled by index
    and quarter first, so a task aggregates only its own indexes. Adaptive query execution splits oversized partitions.

    The series may already be packed with :func:`pack_by_quarter`. Only the quarter-membership pairs that satisfy the
    SQL condition ``needed`` are kept and shuffled.
    """
    packed = series if "_quarter" in series.columns else pack_by_quarter(series)
    return explode_to_days(
        join_to_indexes(packed, memberships)
        .filter(needed)
        .hint("rebalance", "index_id", "_quarter")
    )


def pack_by_quarter(daily_rows: DataFrame) -> DataFrame:
    """Group into one row per stock and ``_quarter``, collecting every other column into an array of daily values."""
    value_cols = daily_rows.drop("stock_id").columns
    return (
        daily_rows.groupBy(
            "stock_id", F.expr("trunc(observation_date, 'quarter') AS _quarter")
        )
        .agg(F.collect_list(F.struct(*value_cols)).alias("days"))
        .select("stock_id", "_quarter", *(f"days.{column}" for column in value_cols))
    )


def explode_to_days(packed: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_by_quarter` into daily rows. Non-array columns are repeated for each day."""
    array_cols = [
        column for column, data_type in packed.dtypes if data_type.startswith("array")
    ]
    return packed.select(
        *packed.drop("_quarter", *array_cols).columns,
        F.inline(F.arrays_zip(*array_cols)),
    )
