"""Filtering and rebalancing helpers for tables partitioned by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateRange = tuple[date, date]

# Spark's partition name for rows with a null date.
NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_month(df: DataFrame, date_column: str) -> DataFrame:
    return df.withColumn("month", F.trunc(date_column, "month"))


def rebalance_by_month(
    df: DataFrame, date_column: str = "observation_date"
) -> DataFrame:
    """Rebalance a full history by month before writing, to avoid one small file per task in every partition.

    Adaptive execution splits each month into evenly sized shuffle partitions.
    """
    return with_month(df, date_column).hint("rebalance", "month")


def get_date_range(df: DataFrame, date_column: str = "observation_date") -> DateRange:
    """Return the min and max date of incoming rows, used to limit reads. The range is empty if there are no dates."""
    start_date, end_date = df.selectExpr(
        f"CAST(min({date_column}) AS DATE)", f"CAST(max({date_column}) AS DATE)"
    ).first()
    return (date.max, date.min) if start_date is None else (start_date, end_date)


def in_date_range(date_column: str, date_range: DateRange) -> Column:
    """Build an inclusive date range predicate that allows both partition pruning and row group skipping."""
    start_date, end_date = date_range
    partition_filter = (
        f"month BETWEEN DATE '{start_date.replace(day=1)}' AND DATE '{end_date}'"
    )
    return F.expr(
        f"CAST({date_column} AS DATE) BETWEEN DATE '{start_date}' AND DATE '{end_date}' AND {partition_filter}"
    )


def in_months(date_column: str, months: set[str]) -> Column:
    """Build a predicate like :func:`in_date_range` for the named month partitions. It never evaluates to null."""
    partition_filter = in_month_partitions(months)
    return (
        partition_filter
        if NULL_MONTH_PARTITION in months or not months
        else partition_filter & F.expr(f"{date_column} >= DATE '{min(months)}'")
    )


def in_month_partitions(months: set[str]) -> Column:
    """Build a partition-only predicate that, unlike :func:`in_months`, still allows pruning when negated."""
    month_starts = [
        F.expr(f"DATE '{month}'") for month in sorted(months - {NULL_MONTH_PARTITION})
    ]
    return F.when(F.isnull("month"), NULL_MONTH_PARTITION in months).otherwise(
        F.col("month").isin(month_starts)
    )


def get_overlapping_months(months: set[str], date_range: DateRange) -> set[str]:
    """Return the months that overlap the date range."""
    return {
        month
        for month in months
        if str(date_range[0].replace(day=1)) <= month <= str(date_range[1])
    }
