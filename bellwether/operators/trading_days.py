"""Trading calendar operators. A trading day is any date with at least one row in the history."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.operators.bars import STOCK_SERIES, SeriesSpec
from bellwether.operators.listings import select_active_stocks


def build_trading_calendar(observations: DataFrame) -> DataFrame:
    """Return one row per trading day with its zero-based ``day_number`` and the calendar's ``day_count``.

    The result has at most 366 rows per year regardless of data volume, so it is safe to broadcast.
    """
    dates = observations.select("observation_date").distinct()
    days = dates.agg(F.expr("sort_array(collect_list(observation_date)) AS days"))
    return _explode_calendar_days(days)


def collect_distinct_dates(df: DataFrame) -> set[date]:
    """Collect the distinct non-null observation dates to the driver (at most 366 per year)."""
    return {
        row.observation_date
        for row in df.select("observation_date").dropna().distinct().collect()
    }


def build_calendar_from_dates(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Build the same calendar as :func:`build_trading_calendar` from already known dates."""
    return _explode_calendar_days(
        spark.range(0, 1, 1, 1).select(date_array(dates).alias("days"))
    )


def date_array(dates: Iterable[date]) -> Column:
    """Return the dates as a sorted array literal."""
    dates_csv = ",".join(day.isoformat() for day in sorted(dates))
    return F.expr(f"CAST(array_remove(split('{dates_csv}', ','), '') AS ARRAY<DATE>)")


def roll_forward_to_trading_day(
    df: DataFrame, date_col: str, dates: set[date]
) -> DataFrame:
    """Roll each date to the first trading day on or after it, and add the prior trading day as ``previous_date``.

    Nulls map to the first trading day, and rows after the last one are dropped. The broadcast lookup has one row
    per day in the calendar's date range.
    """
    date_lookup = (
        build_calendar_from_dates(df.sparkSession, dates)
        .select(
            "observation_date",
            F.get(date_array(dates), F.col("day_number") - 1).alias("previous_date"),
        )
        .withColumn(
            date_col,
            F.expr(
                "explode(sequence(nvl(previous_date + 1, observation_date), observation_date))"
            ),
        )
    )
    clamped = df.withColumn(
        date_col, F.greatest(date_col, F.array_min(date_array(dates)))
    )
    return (
        clamped.join(F.broadcast(date_lookup), date_col)
        .drop(date_col)
        .withColumnRenamed("observation_date", date_col)
    )


def forward_fill_bars(
    bars: DataFrame, calendar: DataFrame, series: SeriesSpec = STOCK_SERIES
) -> DataFrame:
    """Forward-fill each bar over the trading days until the entity's next bar or the end of the calendar.

    ``bar_date`` is the bar's original date. Each bar fills only its own gap, avoiding an entity-by-date cross join.
    """
    return (
        _with_next_day_number(bars, calendar, series)
        .withColumnRenamed("observation_date", "bar_date")
        .withColumn(
            "day_number", F.expr("explode(sequence(day_number, next_day_number - 1))")
        )
        .join(_broadcast_date_lookup(calendar, "observation_date"), "day_number")
        .drop("day_number", "next_day_number", "day_count")
    )


def find_missing_bar_gaps(observations: DataFrame, stocks: DataFrame) -> DataFrame:
    """Find the ranges of consecutive trading days missing after each active stock's first observation."""
    calendar = build_trading_calendar(observations)
    observed_days = observations.select(*STOCK_SERIES.day_key).distinct()
    return (
        _with_next_day_number(observed_days, calendar, STOCK_SERIES)
        .filter("next_day_number > day_number + 1")
        .join(select_active_stocks(stocks), "stock_id", "left_semi")
        .selectExpr(
            "stock_id",
            "day_number + 1 AS day_number",
            "next_day_number - day_number - 1 AS missing_days",
            "next_day_number = day_count AS still_open",
        )
        .join(_broadcast_date_lookup(calendar, "gap_start"), "day_number")
        .withColumn("day_number", F.expr("day_number + missing_days - 1"))
        .join(_broadcast_date_lookup(calendar, "gap_end"), "day_number")
        .select("stock_id", "gap_start", "gap_end", "missing_days", "still_open")
    )


def _explode_calendar_days(days: DataFrame) -> DataFrame:
    return days.selectExpr(
        "posexplode(days) AS (day_number, observation_date)", "size(days) AS day_count"
    )


def _with_next_day_number(
    bars: DataFrame, calendar: DataFrame, series: SeriesSpec
) -> DataFrame:
    numbered = bars.join(F.broadcast(calendar), "observation_date")
    return numbered.withColumn(
        "next_day_number",
        F.coalesce(F.lead("day_number").over(series.by_date()), "day_count"),
    )


def _broadcast_date_lookup(calendar: DataFrame, date_col: str) -> DataFrame:
    return F.broadcast(
        calendar.selectExpr("day_number", f"observation_date AS {date_col}")
    )
