"""Technical indicators computed over each stock's or index's time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellwether.functions.money import exact_ratio_key, price_ratio
from bellwether.operators.bars import (
    STOCK_SERIES,
    SeriesSpec,
    daily_bars,
    log_returns,
    filter_positive_closes,
)

TRADING_DAYS_PER_YEAR = 252


def moving_average_crossings(
    observations: DataFrame, short_period: int = 50, long_period: int = 200
) -> DataFrame:
    """Find bars where the short moving average of the close crosses above the long one (``up``) or stops exceeding it.

    Window sums are differences of one exact running sum, so the cost does not grow with the window size.
    """
    date_window = STOCK_SERIES.by_date()
    cumulative = filter_positive_closes(observations).select(
        *STOCK_SERIES.day_key,
        F.row_number().over(date_window).alias("bar_number"),
        F.sum("close_price")
        .over(date_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("total"),
    )
    return (
        cumulative.withColumns(
            {
                f"sum_{n}": F.col("total") - F.lag("total", n, 0).over(date_window)
                for n in (short_period, long_period)
            }
        )
        .filter(f"bar_number >= {long_period}")
        .withColumn(
            "above",
            F.expr(
                f"sum_{short_period} * {long_period} > sum_{long_period} * {short_period}"
            ),
        )
        .withColumn("was_above", F.lag("above").over(date_window))
        .filter("above != was_above")
        .selectExpr(
            *STOCK_SERIES.day_key,
            "if(above, 'up', 'down') AS direction",
            *(
                f"CAST(sum_{n} AS DOUBLE) / {n} AS average_{n}"
                for n in (short_period, long_period)
            ),
        )
    )


def rolling_volatility(observations: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the annualised sample standard deviation of each stock's last ``window_size`` log returns."""
    rolling_stddev = F.stddev_samp("log_return").over(
        STOCK_SERIES.by_date().rowsBetween(1 - window_size, 0)
    )
    return (
        log_returns(observations)
        .select(
            *STOCK_SERIES.day_key,
            "log_return",
            (rolling_stddev * TRADING_DAYS_PER_YEAR**0.5).alias("volatility"),
            F.row_number().over(STOCK_SERIES.by_date()).alias("return_number"),
        )
        .filter(f"return_number >= {window_size}")
        .drop("return_number")
    )


def volume_spikes(
    observations: DataFrame, window_size: int = 20, multiplier: int = 3
) -> DataFrame:
    """Find bars whose volume exceeds ``multiplier`` times the exact median of the previous ``window_size`` volumes."""
    previous_volumes = F.collect_list("volume").over(
        STOCK_SERIES.by_date().rowsBetween(-window_size, -1)
    )
    twice_median = f"CAST(get(previous, {(window_size - 1) // 2}) AS DECIMAL(19,0)) + get(previous, {window_size // 2})"
    return (
        daily_bars(observations)
        .filter("volume >= 0")
        .withColumn("previous", previous_volumes)
        .filter(f"size(previous) = {window_size}")
        .withColumn(
            "twice_median",
            F.expr(
                f"transform(array(sort_array(previous)), previous -> {twice_median})[0]"
            ),
        )
        .filter(
            f"nullif(twice_median, 0) * {multiplier} < CAST(volume AS DECIMAL(19,0)) * 2"
        )
        .selectExpr(
            *STOCK_SERIES.day_key,
            "volume",
            "CAST(twice_median AS DOUBLE) / 2 AS median_volume",
        )
        .withColumn("spike_ratio", F.expr("volume / median_volume"))
    )


def max_drawdown(history: DataFrame, series: SeriesSpec) -> DataFrame:
    """Compute each entity's maximum drawdown from a running peak, with the peak, trough and recovery dates."""
    running_window = series.by_date().rowsBetween(Window.unboundedPreceding, 0)
    full_window = series.by_date().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peaks = (
        filter_positive_closes(history, series)
        .withColumn("peak", F.max(series.close).over(running_window))
        .withColumn(
            "peak_date",
            F.expr(f"max(if({series.close} = peak, observation_date, NULL))").over(
                running_window
            ),
        )
    )
    drawdown = F.struct(
        exact_ratio_key(series.close, "peak").alias("remaining"),
        F.col("observation_date").alias("trough_date"),
        (1 - price_ratio(series.close, "peak")).alias("drawdown"),
        "peak",
        "peak_date",
    )
    is_recovered = (
        f"observation_date > worst.trough_date AND {series.close} >= worst.peak"
    )
    return (
        peaks.withColumn(
            "worst",
            F.min(F.when(F.expr(f"{series.close} < peak"), drawdown)).over(full_window),
        )
        .groupBy(series.id)
        .agg(
            F.expr("coalesce(max(worst.drawdown), 0D) AS max_drawdown"),
            F.expr("max(worst.peak_date) AS peak_date"),
            F.expr("max(worst.trough_date) AS trough_date"),
            F.expr(
                f"min(observation_date) FILTER (WHERE {is_recovered}) AS recovery_date"
            ),
        )
        .selectExpr(
            f"'{series.entity}' AS entity",
            f"{series.id} AS id",
            f"* EXCEPT ({series.id})",
        )
    )
