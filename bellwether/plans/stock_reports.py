"""Reports on stocks and markets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bellwether.functions.dates import trailing_year
from bellwether.functions.money import market_cap, market_caps
from bellwether.operators import (
    bars,
    index_levels,
    indicators,
    markets,
    ranges,
    shares,
    smoothing,
    snapshots,
    trading_days,
)
from bellwether.operators.bars import INDEX_SERIES, STOCK_SERIES
from bellwether.operators.listings import select_active_stocks
from bellwether.plans.sample_dates import LAST_FINISHED_DAY, PAST_DAY
from bellwether.sources.pages import scrape_shares
from bellwether.sources.tables import (
    INDEX_OBSERVATIONS,
    OBSERVATIONS,
    PRICE_TYPE,
    QUOTE_PAGES,
    STOCKS,
    Table,
)
from bellwether.sources.warehouse import Warehouse, read_table, read_tables

PAST_STOCK_SNAPSHOTS = Table(
    "past_stock_snapshots",
    {
        "as_of": "date",
        "stock_id": "bigint",
        "bar_date": "date",
        **dict.fromkeys(snapshots.value_columns(STOCK_SERIES), PRICE_TYPE),
        "market_cap": "bigint",
    },
)
SHARE_COUNT_PERIODS = Table(
    "share_count_periods",
    {
        "symbol": "string",
        "valid_from": "date",
        "valid_to": "date",
        "last_seen": "date",
        "shares_outstanding": "bigint",
        "readings": "bigint",
    },
)


def stock_change_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the prior close and price change for each stock bar, matching that day's snapshot."""
    return bars.change_history(read_table(spark, input_dir, OBSERVATIONS))


def stock_52w_range(
    spark: SparkSession, input_dir: str, as_of: date = LAST_FINISHED_DAY
) -> DataFrame:
    """Compute each stock's 52-week high and low as of the given date."""
    return snapshots.year_range(
        read_table(spark, input_dir, OBSERVATIONS, trailing_year(as_of)),
        STOCK_SERIES,
        as_of,
    )


def stock_rolling_52w_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each stock's rolling 52-week high and low for every bar date."""
    return ranges.compute_rolling_range(read_table(spark, input_dir, OBSERVATIONS))


def new_52w_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every day on which a stock set a new 52-week high or low."""
    return ranges.find_new_extremes(read_table(spark, input_dir, OBSERVATIONS))


def carry_forward_caps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute market caps per active stock and trading day, forward-filling days without a bar."""
    observations, stocks = read_tables(spark, input_dir, OBSERVATIONS, STOCKS)
    cap_columns = market_caps()
    bars_with_caps = index_levels.compute_bar_points(
        bars.daily_bars(observations), stocks
    ).withColumns(cap_columns)
    filled_bars = trading_days.forward_fill_bars(
        bars_with_caps, trading_days.build_trading_calendar(observations)
    )
    return filled_bars.select(*STOCK_SERIES.day_key, "bar_date", *cap_columns)


def stock_snapshots_as_of(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = PAST_DAY,
) -> DataFrame:
    """Rebuild active stocks' snapshots for a past date from the bar history and append them to a separate table."""
    warehouse = Warehouse.open(spark, input_dir, output_dir).labelled(as_of.isoformat())
    daily_summaries = snapshots.day_summaries(
        warehouse.read(OBSERVATIONS, (date.min, as_of)), STOCK_SERIES
    )
    rebuilt_snapshots = (
        snapshots.rebuild(daily_summaries, STOCK_SERIES, as_of)
        .join(
            select_active_stocks(
                warehouse.read(STOCKS), "shares_outstanding", f"DATE '{as_of}' AS as_of"
            ),
            "stock_id",
        )
        .withColumn("market_cap", market_cap("current_price"))
    )
    return warehouse.append(PAST_STOCK_SNAPSHOTS, rebuilt_snapshots).drop("as_of")


def share_count_periods(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an effective-dated history of each symbol's share count from all scraped pages."""
    periods = shares.count_periods(_load_share_readings(spark, input_dir))
    return Warehouse.open(spark, input_dir, output_dir).replace(
        SHARE_COUNT_PERIODS, periods
    )


def market_cap_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each stored bar's market cap from the point-in-time share count rather than the current one."""
    observations, stocks = read_tables(spark, input_dir, OBSERVATIONS, STOCKS)
    return shares.market_cap_history(
        observations, stocks, _load_share_readings(spark, input_dir)
    )


def suspected_splits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect stock splits as price jumps that offset a jump in the scraped share count."""
    observations, stocks = read_tables(spark, input_dir, OBSERVATIONS, STOCKS)
    return shares.suspected_splits(
        observations, stocks, _load_share_readings(spark, input_dir)
    )


def split_adjusted_closes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adjust historical closes and volumes for splits, restating them on the current share basis."""
    return shares.adjust_for_splits(
        read_table(spark, input_dir, OBSERVATIONS), suspected_splits(spark, input_dir)
    )


def resample_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample daily stock bars into weekly and monthly bars."""
    return bars.resample(read_table(spark, input_dir, OBSERVATIONS))


def moving_average_crossings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the days on which the 50-bar and 200-bar moving averages of a stock's close cross."""
    return indicators.moving_average_crossings(
        read_table(spark, input_dir, OBSERVATIONS)
    )


def rolling_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each stock's annualised volatility over a rolling window of 20 daily returns."""
    return indicators.rolling_volatility(read_table(spark, input_dir, OBSERVATIONS))


def volume_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the days on which a stock's volume exceeded three times the median of its previous 20 volumes."""
    return indicators.volume_spikes(read_table(spark, input_dir, OBSERVATIONS))


def smoothed_price_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exponential moving averages and relative strength over each stock's full history."""
    return smoothing.compute_smoothed_indicators(
        read_table(spark, input_dir, OBSERVATIONS)
    )


def max_drawdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery date for each stock and index."""
    observations, index_observations = read_tables(
        spark, input_dir, OBSERVATIONS, INDEX_OBSERVATIONS
    )
    return indicators.max_drawdown(observations, STOCK_SERIES).union(
        indicators.max_drawdown(index_observations, INDEX_SERIES)
    )


def top_movers(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """List each market's biggest gainers and losers on every trading day."""
    return markets.top_movers(
        *read_tables(spark, input_dir, OBSERVATIONS, STOCKS), count
    )


def turnover_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate traded volume and value by market and month, with subtotals."""
    return markets.turnover_rollup(*read_tables(spark, input_dir, OBSERVATIONS, STOCKS))


def return_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per market and month."""
    return markets.return_quantiles(
        *read_tables(spark, input_dir, OBSERVATIONS, STOCKS)
    )


def _load_share_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    return shares.readings(scrape_shares(read_table(spark, input_dir, QUOTE_PAGES)))
