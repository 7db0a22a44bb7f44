"""Build deduplicated daily series from stored history rows.

A history may contain many rows per entity and date; the row with the lowest id, stored first, is that day's *bar*.
Deduplication aggregates on (entity, date), which allows partial aggregation and avoids skew even when one stock
makes up a third of the table. Each entity then has at most one row per day, so window partitions are small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bellwether.functions.money import price_ratio, rounded_change
from bellwether.operators.keys import get_first_per_key
from bellwether.operators.skew import split_by_bloom_filter
from bellwether.runtime import checkpoint_rows, stored
from bellwether.sources.tables import BAR_VALUE_FIELDS, INDEX_LEVEL_TYPE, PRICE_TYPE

# Daily log returns above this magnitude are treated as splits or bad ticks.
MAX_LOG_RETURN = 0.3


@dataclass(frozen=True)
class SeriesSpec:
    """Column names for one type of history. Stock columns end in ``_price`` and index columns in ``_value``."""

    entity: str
    unit: str
    data_type: str

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def day_key(self) -> list[str]:
        return [self.id, "observation_date"]

    @property
    def close(self) -> str:
        return f"close_{self.unit}"

    @property
    def high(self) -> str:
        return f"high_{self.unit}"

    @property
    def low(self) -> str:
        return f"low_{self.unit}"

    @property
    def over_dates(self) -> str:
        """The SQL ``OVER`` clause equivalent to :meth:`by_date`."""
        return f"OVER (PARTITION BY {self.id} ORDER BY observation_date)"

    def by_date(self) -> WindowSpec:
        return Window.partitionBy(self.id).orderBy("observation_date")


STOCK_SERIES = SeriesSpec("stock", "price", PRICE_TYPE)
INDEX_SERIES = SeriesSpec("index", "value", INDEX_LEVEL_TYPE)


def daily_bars(
    history: DataFrame, series: SeriesSpec = STOCK_SERIES, *totals: str
) -> DataFrame:
    """Deduplicate to the lowest-id row per entity and date, dropping rows with a null date.

    ``totals`` are optional SQL aggregate expressions evaluated over all rows of each entity and date.
    """
    value_columns = [
        column for column in history.columns if column not in ("id", *series.day_key)
    ]
    return get_first_per_key(
        history.filter("observation_date IS NOT NULL"),
        series.day_key,
        "id",
        value_columns,
        *totals,
    )


def filter_positive_closes(
    history: DataFrame, series: SeriesSpec = STOCK_SERIES
) -> DataFrame:
    """Return bars with a positive close, adding the preceding positive close, however old, as ``previous_close``."""
    bars = daily_bars(history, series).filter(f"{series.close} > 0")
    return bars.withColumn("previous_close", F.lag(series.close).over(series.by_date()))


def log_returns(history: DataFrame, series: SeriesSpec = STOCK_SERIES) -> DataFrame:
    """Compute each bar's close-to-close ``growth`` and ``log_return``, keeping bars within ``MAX_LOG_RETURN``."""
    return (
        filter_positive_closes(history, series)
        .withColumn("growth", price_ratio(series.close, "previous_close"))
        .withColumn("log_return", F.log("growth"))
        .filter(f"abs(log_return) <= {MAX_LOG_RETURN}")
    )


def change_history(history: DataFrame, series: SeriesSpec = STOCK_SERIES) -> DataFrame:
    """Return each bar with a non-null close, along with the prior date, prior close and change from that close."""
    prior_close = f"prior_{series.close}"
    return (
        daily_bars(history, series)
        .filter(f"{series.close} IS NOT NULL")
        .select(
            *series.day_key,
            F.lag("observation_date").over(series.by_date()).alias("prior_date"),
            series.close,
            F.lag(series.close).over(series.by_date()).alias(prior_close),
        )
        .withColumn(
            f"change_{series.unit}",
            rounded_change(series.close, prior_close, series.data_type),
        )
    )


def resample(observations: DataFrame) -> DataFrame:
    """Resample stock bars to weekly (starting Monday) and monthly grains. Each aggregate ignores null values."""
    # One shuffle by stock serves both grains; grouping the exploded rows directly would shuffle twice as many.
    return (
        daily_bars(observations)
        .repartition("stock_id")
        .selectExpr("*", "explode(array('week', 'month')) AS grain")
        .groupBy(
            "stock_id",
            "grain",
            F.expr("trunc(observation_date, grain) AS period_start"),
        )
        .agg(
            F.expr("try_sum(volume) AS volume"),
            F.expr(
                "min_by(open_price, if(open_price IS NULL, NULL, observation_date)) AS open_price"
            ),
            F.expr("max(high_price) AS high_price"),
            F.expr("min(low_price) AS low_price"),
            F.expr(
                "max_by(close_price, if(close_price IS NULL, NULL, observation_date)) AS close_price"
            ),
            F.expr("CAST(count(*) AS INT) AS bar_count"),
        )
    )


def compact_bars(observations: DataFrame) -> DataFrame:
    """Eagerly compute daily bars with a source row count (``copies``) and a ``conflicting`` flag if duplicates differ.

    Comparing duplicates more than doubles the shuffle size per day, so it runs in a second pass on duplicated keys only.
    """
    bars = checkpoint_rows(daily_bars(observations, STOCK_SERIES, "count(*) AS copies"))
    conflict_conditions = (
        f"min({column}) < max({column}) OR count({column}) NOT IN (0, count(*))"
        for column in BAR_VALUE_FIELDS
    )
    conflict_expr = f"({' OR '.join(conflict_conditions)}) IS TRUE AS conflicting"
    duplicate_candidates, _ = split_by_bloom_filter(
        observations, bars.filter("copies > 1"), STOCK_SERIES.day_key
    )
    checked_bars = stored(
        daily_bars(
            duplicate_candidates, STOCK_SERIES, "count(*) AS copies", conflict_expr
        ).filter("copies > 1")
    )
    return (
        bars.filter("copies = 1")
        .withColumn("conflicting", F.lit(False))
        .unionByName(checked_bars)
    )
