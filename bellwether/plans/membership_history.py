"""Jobs on the effective-dated membership history (SCD Type 2): recording changes and point-in-time reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bellwether.operators import member_periods, shares
from bellwether.operators.trading_days import (
    build_calendar_from_dates,
    collect_distinct_dates,
)
from bellwether.plans.sample_dates import FIRST_PENDING_DAY
from bellwether.runtime import stored
from bellwether.sources.ids import highest_id
from bellwether.sources.months import rebalance_by_month
from bellwether.sources.pages import scrape_shares
from bellwether.sources.tables import (
    INDEX_BAR_FIELDS,
    INDEX_MEMBER_PERIODS,
    INDEX_MEMBERS,
    MARKET_INDEXES,
    OBSERVATIONS,
    QUOTE_PAGES,
    STOCKS,
    Table,
)
from bellwether.sources.warehouse import Warehouse

POINT_IN_TIME_INDEX_BARS = Table(
    "point_in_time_index_bars",
    {"index_id": "bigint", "observation_date": "date", "member_count": "bigint"}
    | INDEX_BAR_FIELDS,
    monthly_by="observation_date",
)


def record_membership_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = FIRST_PENDING_DAY,
) -> DataFrame:
    """Close the periods of stocks that have left an index and open periods for those that have joined.

    Only changed periods are written, in a single upsert, and memberships before ``as_of`` are unaffected. A rerun is
    a no-op. Returns every period after the update with its ``action``: ``closed``, ``opened`` or ``kept``.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    max_id = highest_id(warehouse, INDEX_MEMBER_PERIODS)
    tables = map(
        warehouse.read, (INDEX_MEMBER_PERIODS, INDEX_MEMBERS, STOCKS, MARKET_INDEXES)
    )
    changes = stored(member_periods.compute_period_changes(*tables, as_of, max_id))
    if not changes.isEmpty():
        warehouse.upsert(INDEX_MEMBER_PERIODS, changes)
    actions = changes.selectExpr(
        "id", f"if(id > {max_id}, 'opened', 'closed') AS action"
    )
    periods = (
        warehouse.read(INDEX_MEMBER_PERIODS)
        .join(actions, "id", "left")
        .fillna({"action": "kept"})
    )
    return member_periods.with_period_number(periods)


def point_in_time_index_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every index's daily bars from point-in-time members and share counts, overwriting any previous result.

    Current inactive flags and stored share counts are ignored, so stocks that were later delisted are included.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    changes, calendar = _load_changes_and_calendar(warehouse)
    replayed = member_periods.replay_holdings(changes, _points(warehouse), calendar)
    return warehouse.replace(POINT_IN_TIME_INDEX_BARS, rebalance_by_month(replayed))


def index_rebalance_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the additions, removals, level change and turnover of every index rebalance."""
    warehouse = Warehouse.open(spark, input_dir, input_dir)
    changes, calendar = _load_changes_and_calendar(warehouse)
    return member_periods.compute_rebalance_impact(
        changes, _points(warehouse), calendar
    )


def _load_changes_and_calendar(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    observations, periods, indexes = map(
        warehouse.read, (OBSERVATIONS, INDEX_MEMBER_PERIODS, MARKET_INDEXES)
    )
    dates = collect_distinct_dates(observations)
    return stored(
        member_periods.compute_holding_changes(periods, indexes, dates)
    ), build_calendar_from_dates(warehouse.spark, dates)


def _points(warehouse: Warehouse) -> DataFrame:
    observations, stocks, pages = map(
        warehouse.read, (OBSERVATIONS, STOCKS, QUOTE_PAGES)
    )
    share_counts = shares.readings(scrape_shares(pages))
    return member_periods.compute_market_cap_points(
        shares.market_cap_history(observations, stocks, share_counts)
    )
