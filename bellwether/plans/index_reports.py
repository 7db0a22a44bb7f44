"""Reports on index history, composition and performance."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from bellwether.functions.dates import trailing_year
from bellwether.operators import (
    bars,
    index_levels,
    index_overlap,
    index_performance,
    index_weights,
    ranges,
    snapshots,
)
from bellwether.operators.bars import INDEX_SERIES
from bellwether.operators.listings import select_active_indexes
from bellwether.operators.memberships import get_active_memberships
from bellwether.plans.sample_dates import LAST_FINISHED_DAY, LAST_YEAR_END
from bellwether.plans.common import read_memberships
from bellwether.sources.months import rebalance_by_month
from bellwether.sources.tables import (
    INDEX_MEMBERS,
    INDEX_OBSERVATIONS,
    MARKET_INDEXES,
    OBSERVATIONS,
    REPLAYED_INDEX_BARS,
    STOCKS,
    Table,
)
from bellwether.sources.warehouse import Warehouse, read_table, read_tables

LARGE_CAP_MEMBERS = Table(
    "large_cap_members",
    {
        "market": "string",
        "quarter_start": "date",
        "stock_id": "bigint",
        "market_cap": "bigint",
        "cap_rank": "int",
        "newcomer": "boolean",
    },
    monthly_by="quarter_start",
)


def index_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each active index's high, low and close from the stored market caps, without writing a bar."""
    indexes, members, stocks = read_tables(
        spark, input_dir, MARKET_INDEXES, INDEX_MEMBERS, STOCKS
    )
    return index_levels.current_levels(members, stocks).join(
        select_active_indexes(indexes), "index_id"
    )


def index_52w_range(
    spark: SparkSession, input_dir: str, as_of: date = LAST_FINISHED_DAY
) -> DataFrame:
    """Compute each index's 52-week high and low from its own bars, as of a given date."""
    return snapshots.year_range(
        read_table(spark, input_dir, INDEX_OBSERVATIONS, trailing_year(as_of)),
        INDEX_SERIES,
        as_of,
    )


def index_history_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every active index's daily bars from the full stock history, overwriting any previous replay."""
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    observations, stocks, indexes, members = map(
        warehouse.read, (OBSERVATIONS, STOCKS, MARKET_INDEXES, INDEX_MEMBERS)
    )
    replayed = index_levels.replay_index_bars(
        observations, stocks, get_active_memberships(indexes, members)
    )
    return warehouse.replace(REPLAYED_INDEX_BARS, rebalance_by_month(replayed))


def index_history_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the stored index history with a full replay and list every day that would be restated."""
    replayed = index_levels.replay_index_bars(*_read_member_history(spark, input_dir))
    return index_levels.reconcile_index_bars(
        replayed, *read_tables(spark, input_dir, INDEX_OBSERVATIONS, MARKET_INDEXES)
    )


def index_change_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each stored index bar's prior close, which is also its correct open, and the change from it."""
    return bars.change_history(
        read_table(spark, input_dir, INDEX_OBSERVATIONS), INDEX_SERIES
    ).drop("prior_date")


def index_rolling_52w_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each index's 52-week high and low on every bar date, with the dates on which they were set."""
    return ranges.compute_rolling_range_with_dates(
        read_table(spark, input_dir, INDEX_OBSERVATIONS), INDEX_SERIES
    )


def index_period_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each index's month-end level with its monthly, year-to-date and twelve-month returns."""
    return index_performance.period_returns(
        *read_tables(spark, input_dir, INDEX_OBSERVATIONS, MARKET_INDEXES)
    )


def index_move_attribution(
    spark: SparkSession,
    input_dir: str,
    start: date = LAST_YEAR_END,
    end: date = LAST_FINISHED_DAY,
) -> DataFrame:
    """Attribute each index's change over a period to its members, in index points."""
    return index_performance.move_attribution(
        *_read_member_history(spark, input_dir), start, end
    )


def index_breadth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each index's advancing and declining members per day and compute the cumulative advance-decline line."""
    return index_performance.breadth(*_read_member_history(spark, input_dir))


def index_stale_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the days on which an index level uses forward-filled prices, and how many points they contribute."""
    return index_performance.stale_points(*_read_member_history(spark, input_dir))


def chain_linked_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cap-weighted and equal-weighted series (base 1000) that stay continuous across listings and splits."""
    return index_performance.chain_linked_levels(
        *_read_member_history(spark, input_dir)
    )


def traded_stocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct members of each index that traded, per month and cumulatively."""
    observations = read_table(spark, input_dir, OBSERVATIONS)
    return index_performance.count_traded_members(
        observations, read_memberships(spark, input_dir)
    )


def index_constituent_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each index's current constituents with their points, weight and rank."""
    return index_weights.constituent_weights(_read_holdings(spark, input_dir))


def index_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how concentrated each index is in its largest members."""
    return index_weights.compute_concentration(_read_holdings(spark, input_dir))


def capped_index_weights(
    spark: SparkSession, input_dir: str, limit: float = 0.15
) -> DataFrame:
    """Cap every member's index weight, redistributing the excess to the other members."""
    return index_weights.capped_weights(_read_holdings(spark, input_dir), limit)


def quarterly_reconstitution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    coverage_percent: int = 85,
) -> DataFrame:
    """Select and store each market's large-cap index members for every quarter, flagging additions."""
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    members = index_weights.select_quarterly_members(
        warehouse.read(OBSERVATIONS), warehouse.read(STOCKS), coverage_percent
    )
    return warehouse.replace(LARGE_CAP_MEMBERS, members)


def similar_indexes(
    spark: SparkSession, input_dir: str, min_overlap: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all pairs of indexes whose members largely overlap."""
    stocks = read_table(spark, input_dir, STOCKS)
    return index_overlap.find_similar_indexes(
        read_memberships(spark, input_dir), stocks, min_overlap
    )


def _read_member_history(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return [
        *read_tables(spark, input_dir, OBSERVATIONS, STOCKS),
        read_memberships(spark, input_dir),
    ]


def _read_holdings(spark: SparkSession, input_dir: str) -> DataFrame:
    return index_weights.compute_holdings(
        read_memberships(spark, input_dir), read_table(spark, input_dir, STOCKS)
    )
