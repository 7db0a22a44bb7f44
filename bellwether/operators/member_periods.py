"""Effective-dated membership history: reconciliation with current members and point-in-time index valuation.

A period covers ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Null bounds are open-ended, and an empty
or reversed period covers nothing. An index's *holding* of a stock is the number of their periods that cover a date.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.functions.expressions import all_not_null
from bellwether.functions.money import index_points
from bellwether.operators.bars import INDEX_SERIES, STOCK_SERIES
from bellwether.operators.index_levels import CAP_COLUMNS
from bellwether.operators.keys import with_surrogate_ids
from bellwether.operators.listings import select_active_indexes, select_active_stocks
from bellwether.operators.memberships import (
    explode_to_days,
    pack_by_quarter,
    join_series_to_indexes,
)
from bellwether.operators.skew import rank_in_groups, salted_join
from bellwether.operators.trading_days import (
    forward_fill_bars,
    roll_forward_to_trading_day,
)
from bellwether.runtime import stored
from bellwether.sources.tables import INDEX_MEMBER_PERIODS, INDEX_LEVEL_TYPE

MEMBERSHIP_KEY = ["index_id", "stock_id"]

# Sentinel date later than any trading day.
_OPEN_END_DATE = "DATE '10000-01-01'"
# Whether a row of quarterly deltas overlaps the range from ``since`` (inclusive) to ``until`` (exclusive).
_OVERLAP_CONDITION = "array_min(observation_date) < until AND ends_on > since"


def compute_period_changes(
    periods: DataFrame,
    members: DataFrame,
    stocks: DataFrame,
    indexes: DataFrame,
    day: date,
    max_id: int,
) -> DataFrame:
    """Return the periods to close or open on ``day`` so that each holding matches its row count in ``members``.

    A pair whose stock or index is unknown or inactive is not held. Surplus periods are closed in descending id
    order, and new ones get ids above ``max_id``. Only the rows of pairs with mismatched counts are sorted.
    """
    active_members = salted_join(
        members,
        select_active_indexes(indexes),
        ["index_id"],
        "left_semi",
        salt_by=["id"],
    )
    active_members = salted_join(
        active_members,
        select_active_stocks(stocks),
        ["stock_id"],
        "left_semi",
        salt_by=["id"],
        sized_by=members,
    )
    day_sql = f"DATE '{day}'"
    started_periods = periods.filter(f"valid_from IS NULL OR valid_from <= {day_sql}")
    current_periods = started_periods.filter(
        f"valid_to IS NULL OR valid_to > {day_sql}"
    )
    candidates = current_periods.selectExpr(
        "id", *MEMBERSHIP_KEY, "valid_from", f"{day_sql} AS valid_to", "false AS opens"
    ).union(active_members.selectExpr("id", *MEMBERSHIP_KEY, day_sql, "NULL", "true"))
    mismatched_pairs = stored(
        candidates.groupBy(*MEMBERSHIP_KEY)
        .agg(F.expr("count_if(opens) AS wanted"), F.expr("count_if(NOT opens) AS held"))
        .filter("wanted != held")
        .selectExpr(
            *MEMBERSHIP_KEY, "wanted > held AS opens", "least(wanted, held) AS matched"
        )
    )
    mismatched_rows = salted_join(
        candidates, mismatched_pairs, [*MEMBERSHIP_KEY, "opens"], salt_by=["id"]
    )
    changes = rank_in_groups(mismatched_rows, MEMBERSHIP_KEY, [F.asc("id")]).filter(
        "rank > matched"
    )
    new_periods = with_surrogate_ids(
        changes.filter("opens"), max_id, [*MEMBERSHIP_KEY, "rank"]
    )
    return (
        changes.filter("NOT opens")
        .unionByName(new_periods)
        .select(INDEX_MEMBER_PERIODS.columns)
    )


def with_period_number(periods: DataFrame) -> DataFrame:
    """Add ``period_number``, which numbers each index-stock pair's periods from 1 by ascending id."""
    ranked = rank_in_groups(periods, MEMBERSHIP_KEY, [F.asc("id")])
    return ranked.selectExpr(
        *MEMBERSHIP_KEY,
        "int(rank) AS period_number",
        *periods.drop(*MEMBERSHIP_KEY).columns,
    )


def compute_holding_changes(
    periods: DataFrame, indexes: DataFrame, dates: set[date]
) -> DataFrame:
    """Compute the net ``change`` in each holding of a known index from ``previous_date`` to trading day ``changed_on``.

    Initial holdings appear as changes on the first trading day, which has no previous date. Each pair has at most one
    row per day, even if duplicated in the input. The new ``holding`` is valid ``until`` the pair's next change.
    """
    boundary_events = (
        periods.filter(
            "valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to"
        )
        .selectExpr(
            *MEMBERSHIP_KEY,
            "stack(2, valid_from, 1, valid_to, -1) AS (changed_on, change)",
        )
        .filter("change > 0 OR changed_on IS NOT NULL")
    )
    changes = (
        roll_forward_to_trading_day(boundary_events, "changed_on", dates)
        .groupBy(*MEMBERSHIP_KEY, "changed_on", "previous_date")
        .agg(F.expr("sum(change) AS change"))
        .filter("change != 0")
    )
    index_ids = indexes.selectExpr("id AS index_id")
    changes = salted_join(
        changes,
        index_ids,
        ["index_id"],
        "left_semi",
        salt_by=["stock_id"],
        sized_by=periods,
    )
    date_window = "OVER (PARTITION BY index_id, stock_id ORDER BY changed_on)"
    until_expr = f"lead(changed_on, 1, {_OPEN_END_DATE}) {date_window} AS until"
    return changes.selectExpr("*", f"sum(change) {date_window} AS holding", until_expr)


def compute_market_cap_points(market_caps: DataFrame) -> DataFrame:
    """Compute ``high_points``, ``low_points`` and ``close_points`` for bars that have all three market caps."""
    point_cols = (
        index_points(cap_col).alias(f"{side}_points")
        for side, cap_col in CAP_COLUMNS.items()
    )
    return market_caps.filter(all_not_null(CAP_COLUMNS.values())).select(
        *STOCK_SERIES.day_key, *point_cols
    )


def replay_holdings(
    changes: DataFrame, points: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each index's bar and ``member_count`` for trading days on which it holds a stock that has been priced.

    Each bar opens at the previous bar's close, even if the index held nothing in between.
    """
    value_exprs = {
        "member_count": "1L",
        **{side: f"{side}_points" for side in CAP_COLUMNS},
    }
    level_exprs = (
        f"try_cast({side} AS {INDEX_LEVEL_TYPE}) AS {side}_value"
        for side in ("open", *CAP_COLUMNS)
    )
    return (
        _aggregate_holdings(
            changes,
            _compute_quarterly_deltas(points, value_exprs),
            calendar,
            value_exprs,
        )
        .filter("member_count > 0")
        .withColumn("open", F.lag("close").over(INDEX_SERIES.by_date()))
        .selectExpr(*INDEX_SERIES.day_key, "member_count", *level_exprs)
    )


def compute_rebalance_impact(
    changes: DataFrame, points: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count additions and removals per index and rebalance date, and value old and new holdings at the prior close.

    ``weight_turnover`` is half the sum of all absolute weight changes, and null unless both totals are positive.
    Unchanged holdings are all rescaled by the same factor, so they are handled as one total rather than per stock.
    ``points`` is read once, and a stock's close is looked up only for the trading day before each of its changes.
    """
    value_exprs = {"points_before": "close_points", "gross": "abs(close_points)"}
    deltas = stored(_compute_quarterly_deltas(points, value_exprs))
    rebalances = changes.filter("previous_date IS NOT NULL").drop("until")
    lookup_ranges = rebalances.selectExpr(
        "stock_id", "previous_date AS since", "changed_on AS until"
    ).distinct()
    prior_closes = (
        explode_to_days(
            deltas.join(lookup_ranges, "stock_id").filter(_OVERLAP_CONDITION)
        )
        .filter("observation_date < until")
        .groupBy("stock_id", F.col("since").alias("previous_date"))
        .agg(F.expr("sum(points_before) AS close_points"))
    )
    priced_changes = stored(
        salted_join(
            rebalances,
            prior_closes,
            ["stock_id", "previous_date"],
            "left",
            salt_by=["index_id"],
            sized_by=changes,
        )
        .fillna({"close_points": 0})
        .selectExpr(
            "*",
            "(holding - change) * close_points AS old_points",
            "holding * close_points AS new_points",
        )
    )
    daily_totals = _aggregate_holdings(changes, deltas, calendar, value_exprs)
    rebalance_totals = stored(
        priced_changes.groupBy("index_id", "changed_on", "previous_date")
        .agg(
            F.expr("sum(new_points - old_points) AS jump"),
            F.expr("sum(abs(old_points)) AS moved"),
        )
        .join(
            daily_totals.withColumnRenamed("observation_date", "previous_date"),
            ["index_id", "previous_date"],
            "left",
        )
        .fillna({"points_before": 0, "gross": 0})
        .withColumns(
            {
                "points_after": F.expr("points_before + jump"),
                "unmoved": F.expr("gross - moved"),
            }
        )
        .select("index_id", "changed_on", "points_before", "points_after", "unmoved")
    )
    total_weight_change = f"sum({_weight_change_sql('old_points', 'new_points')}) + {_weight_change_sql('unmoved', 'unmoved')}"
    return (
        salted_join(
            priced_changes,
            rebalance_totals,
            ["index_id", "changed_on"],
            salt_by=["stock_id"],
        )
        .groupBy(
            "index_id",
            F.col("changed_on").alias("observation_date"),
            "points_before",
            "points_after",
            "unmoved",
        )
        .agg(
            F.expr("count_if(holding = change) AS joiners"),
            F.expr("count_if(holding = 0) AS leavers"),
            F.expr(
                f"if(least(points_before, points_after) > 0, ({total_weight_change}) / 2, NULL) AS weight_turnover"
            ),
        )
        .select(
            *INDEX_SERIES.day_key,
            "joiners",
            "leavers",
            "points_before",
            "points_after",
            "weight_turnover",
        )
    )


def _compute_quarterly_deltas(
    points: DataFrame, values: Mapping[str, str]
) -> DataFrame:
    """Compute bar-to-bar deltas of the integer expressions in ``values`` for each stock, packed by quarter.

    Each quarter restarts from zero and ``ends_on`` the stock's first bar after that quarter, so the values on any
    date can be reconstructed from a single row, however old the latest bar is.
    """
    date_window = STOCK_SERIES.over_dates
    same_quarter = (
        f"lag(observation_date) {date_window} >= trunc(observation_date, 'quarter')"
    )
    delta_exprs = (
        f"{expr} - if({same_quarter}, lag({expr}) {date_window}, 0) AS {name}"
        for name, expr in values.items()
    )
    deltas = points.selectExpr(
        *STOCK_SERIES.day_key,
        *delta_exprs,
        f"lead(observation_date, 1, {_OPEN_END_DATE}) {date_window} AS next_date",
    )
    return (
        pack_by_quarter(deltas)
        .withColumn("ends_on", F.array_max("next_date"))
        .drop("next_date")
    )


def _aggregate_holdings(
    changes: DataFrame, deltas: DataFrame, calendar: DataFrame, names: Collection[str]
) -> DataFrame:
    """Sum the values encoded by :func:`_compute_quarterly_deltas` over each index's holdings, per trading day.

    An index is joined only to the quarters in which it holds a stock. Each delta is added once both it and the holding
    are in effect, and subtracted when either ends, so a running sum gives the totals without a member-date cross join.
    """
    holdings = changes.filter("holding != 0").selectExpr(
        *MEMBERSHIP_KEY, "holding", "changed_on AS since", "until"
    )
    boundary_events_expr = "stack(2, greatest(observation_date, since), holding, least(ends_on, until), -holding)"
    running_totals = (
        join_series_to_indexes(deltas, holdings, needed=_OVERLAP_CONDITION)
        .filter("observation_date < until")
        .selectExpr("index_id", *names, f"{boundary_events_expr} AS (day, change)")
        .filter(f"day < {_OPEN_END_DATE}")
        .groupBy("index_id", F.col("day").alias("observation_date"))
        .agg(*(F.expr(f"sum(change * {name}) AS {name}") for name in names))
        .selectExpr(
            *INDEX_SERIES.day_key,
            *(f"sum({name}) {INDEX_SERIES.over_dates} AS {name}" for name in names),
        )
    )
    return forward_fill_bars(running_totals, calendar, INDEX_SERIES).drop("bar_date")


def _weight_change_sql(old_points: str, new_points: str) -> str:
    return f"abs(try_divide({new_points}, points_after) - try_divide({old_points}, points_before))"
