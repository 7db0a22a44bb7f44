"""Compute exact incremental updates for a batch of new bars while reading as little history as possible.

Most bars are recent and depend only on the stock's preceding priced bar. Only stocks with a late-arriving bar,
or without a recent preceding bar, need their full daily history. An index level is a sum over members, so the
deltas in each stock's points can be added directly to the stored levels.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.functions.dates import days_before, trailing_year
from bellwether.functions.expressions import all_not_null
from bellwether.functions.money import index_points, market_caps
from bellwether.operators import snapshots
from bellwether.operators.bars import INDEX_SERIES, STOCK_SERIES
from bellwether.operators.index_levels import CAP_COLUMNS
from bellwether.operators.listings import select_active_stocks
from bellwether.operators.skew import filter_history_by_stocks
from bellwether.operators.trading_days import forward_fill_bars
from bellwether.runtime import checkpoint_rows, checkpoint_with_aggregate
from bellwether.sources.tables import BAR_VALUE_FIELDS

# Up to this fraction of a batch may be treated as late. The recent period starts a margin before that date quantile.
LATE_BAR_FRACTION = 0.1
RECENT_MARGIN_DAYS = 10

_PRICE_COLUMNS = tuple(f"{field}_price" for field in CAP_COLUMNS)


def choose_recent_start(arrived: DataFrame) -> date | None:
    """Return the start of the batch's recent period, or None if it has no bars. The choice does not affect results."""
    quantile_date = arrived.selectExpr(
        f"percentile_approx(observation_date, {LATE_BAR_FRACTION}, 100)"
    ).first()[0]
    return quantile_date and days_before(quantile_date, RECENT_MARGIN_DAYS)


def overlay(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return one row per stock and date with the stored summary (``old``) and bar to upsert (``new``), both nullable.

    An incoming bar replaces a stored bar only if the stored bar came from a streamed record with a higher id.
    """
    old_struct = F.struct(
        "id", "streamed_record_id", *_PRICE_COLUMNS, "day_high", "day_low"
    ).alias("old")
    new_struct = F.struct(
        F.col("record_id").alias("streamed_record_id"), *BAR_VALUE_FIELDS
    ).alias("new")
    stored_summaries = snapshots.day_summaries(history, STOCK_SERIES).select(
        *STOCK_SERIES.day_key, old_struct
    )
    joined = stored_summaries.join(
        arrived.select(*STOCK_SERIES.day_key, new_struct), STOCK_SERIES.day_key, "full"
    )
    upsert_condition = "old IS NULL OR new.streamed_record_id < old.streamed_record_id"
    return joined.withColumn("new", F.expr(f"if({upsert_condition}, new, NULL)"))


def overlay_affected_stocks(
    history: Callable[[tuple[date, date]], DataFrame],
    arrived: DataFrame,
    recent_start: date,
    last_date: date,
) -> DataFrame:
    """Build an :func:`overlay` with bars only for stocks that may change, splitting the history at ``recent_start``.

    ``history`` reads a date range and is called once for each side of the split. Stocks that do not need older bars
    keep only the highs and lows for their 52-week range. If no stock needs them, nothing before that range is read.
    Dates common to every range ending between ``recent_start`` and ``last_date`` are merged before the shuffle.
    """
    is_recent = f"observation_date >= DATE '{recent_start}'"
    late_bars = arrived.filter(f"NOT {is_recent}")
    recent_overlay = checkpoint_rows(
        overlay(history((recent_start, date.max)), arrived.filter(is_recent))
    )
    affected_stocks, needs_full_history = checkpoint_with_aggregate(
        recent_overlay.selectExpr(
            *STOCK_SERIES.day_key,
            "new IS NOT NULL AS changes",
            f"{_has_all_prices('old')} AS priced",
        )
        .union(late_bars.selectExpr(*STOCK_SERIES.day_key, "true", "false"))
        .groupBy("stock_id")
        .agg(
            F.expr("min(observation_date) FILTER (WHERE changes) AS first_change"),
            F.expr("min(observation_date) FILTER (WHERE priced) AS first_priced"),
        )
        .filter("first_change IS NOT NULL")
        .selectExpr(
            "stock_id", "(first_priced < first_change) IS NOT TRUE AS needs_past"
        ),
        "bool_or(needs_past)",
    )
    lookback_range = trailing_year(recent_start)
    merged_date = f"least(observation_date, DATE '{trailing_year(last_date)[0]}')"
    if needs_full_history:
        older_history = history((date.min, recent_start)).filter(f"NOT {is_recent}")
        # A row with a null id is never selected as the daily bar, so it contributes only to the high and low.
        collapse_exprs = {
            "id": "if(chosen, id, NULL)",
            "observation_date": f"if(chosen, observation_date, {merged_date})",
        }
        older_overlay = (
            filter_history_by_stocks(
                older_history, affected_stocks.filter("needs_past"), keep_others=True
            )
            .filter(f"chosen OR observation_date >= DATE '{lookback_range[0]}'")
            .withColumns(
                {column: F.expr(expr) for column, expr in collapse_exprs.items()}
            )
            .drop("chosen")
            .transform(overlay, late_bars)
        )
    else:
        older_overlay = (
            history(lookback_range)
            .filter(f"NOT {is_recent}")
            .groupBy("stock_id", F.expr(f"{merged_date} AS observation_date"))
            .agg(
                F.expr(
                    "struct(max(high_price) AS day_high, min(low_price) AS day_low) AS old"
                )
            )
            .join(affected_stocks, "stock_id", "left_semi")
        )
    return recent_overlay.join(affected_stocks, "stock_id", "left_semi").unionByName(
        older_overlay, allowMissingColumns=True
    )


def get_changed_bars(overlay_df: DataFrame) -> DataFrame:
    """Return the bars to upsert from an overlay. Bars that replace a stored row carry its ``id``."""
    return overlay_df.filter("new IS NOT NULL").select(
        *STOCK_SERIES.day_key, "old.id", "new.*"
    )


def get_updated_day_summaries(overlay_df: DataFrame) -> DataFrame:
    """Return an overlay's daily summaries with its new bars applied."""
    source_columns = {
        **{column: column for column in _PRICE_COLUMNS},
        "day_high": "high_price",
        "day_low": "low_price",
    }
    value_exprs = (
        f"coalesce(new.{source}, old.{target}) AS {target}"
        for target, source in source_columns.items()
    )
    return overlay_df.selectExpr(*STOCK_SERIES.day_key, *value_exprs)


def compute_delta_corrections(overlay_df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute the deltas to add to each stock's points. A new bar applies from its date until the next priced bar."""
    over_dates = STOCK_SERIES.over_dates
    shares = select_active_stocks(stocks, "shares_outstanding").filter(
        "shares_outstanding IS NOT NULL"
    )
    point_exprs = {
        f"{version}_{field}": index_points(
            f"{version}.{field}_price * shares_outstanding"
        )
        for version in ("old", "new")
        for field in CAP_COLUMNS
    }
    correction_exprs = (
        f"coalesce(new_{field} - coalesce(last(old_{field}, true) {over_dates}, 0), 0) AS {field}"
        for field in CAP_COLUMNS
    )
    delta_exprs = (
        f"{field} - lag({field}, 1, 0) {over_dates} AS {field}_step"
        for field in CAP_COLUMNS
    )
    return (
        overlay_df.filter(f"new IS NOT NULL OR {_has_all_prices('old')}")
        .join(shares, "stock_id")
        .withColumns(point_exprs)
        .selectExpr(
            *STOCK_SERIES.day_key, "new IS NOT NULL AS is_new", *correction_exprs
        )
        .selectExpr(
            *STOCK_SERIES.day_key,
            *delta_exprs,
            f"is_new OR lag(is_new) {over_dates} AS moves",
        )
        .filter("moves")
        .drop("moves")
    )


def corrected_index_bars(
    stored_bars: DataFrame, deltas: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the index bars that are new or changed after applying ``deltas`` and forward-filling over ``calendar``.

    An index's ``stored_bars`` may start at any date before both its first delta and the calendar's first new day.
    """
    ohlc_fields = ("open", *CAP_COLUMNS)
    df = stored_bars.selectExpr(
        *INDEX_SERIES.day_key,
        *(f"CAST({field}_value AS BIGINT) AS old_{field}" for field in ohlc_fields),
    )
    df = df.unionByName(deltas, allowMissingColumns=True).repartition("index_id")
    merge_exprs = (
        F.max(column).alias(column)
        for column in df.columns
        if column not in INDEX_SERIES.day_key
    )
    over_dates = INDEX_SERIES.over_dates
    level_exprs = (
        f"coalesce(last(old_{field}, true) {over_dates}, 0) + coalesce(sum({field}_step) {over_dates}, 0) AS {field}"
        for field in CAP_COLUMNS
    )
    change_conditions = (
        f"{field} IS DISTINCT FROM old_{field}" for field in ohlc_fields
    )
    return (
        forward_fill_bars(
            df.groupBy(*INDEX_SERIES.day_key)
            .agg(*merge_exprs)
            .selectExpr("*", *level_exprs),
            calendar,
            INDEX_SERIES,
        )
        .withColumn("open", F.expr(f"coalesce(lag(close) {over_dates}, old_open)"))
        .filter(" OR ".join(["bar_date < observation_date", *change_conditions]))
        .selectExpr(
            *INDEX_SERIES.day_key,
            *(f"{field} AS {field}_value" for field in ohlc_fields),
        )
    )


def latest_stock_snapshots(overlay_df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build snapshot updates, keyed by ``id``, from the latest bar of each active stock in the overlay."""
    return (
        snapshots.rebuild(get_updated_day_summaries(overlay_df), STOCK_SERIES)
        .join(select_active_stocks(stocks, "shares_outstanding"), "stock_id")
        .withColumns(market_caps("current_price"))
        .withColumnsRenamed({"stock_id": "id", "bar_date": "refreshed_on"})
    )


def latest_index_snapshots(trailing_year_bars: DataFrame) -> DataFrame:
    """Build snapshot updates, keyed by ``id``, from each index's latest replayed bar, whose open is the prior close."""
    source_fields = {
        "current": "close",
        "prior_close": "open",
        "high": "high",
        "low": "low",
    }
    return (
        trailing_year_bars.groupBy(F.col("index_id").alias("id"))
        .agg(
            F.expr("max(observation_date) AS refreshed_on"),
            *(
                F.expr(f"max_by({source}_value, observation_date) AS {target}_value")
                for target, source in source_fields.items()
            ),
            F.expr("max(high_value) AS high_value_52_weeks"),
            F.expr("min(low_value) AS low_value_52_weeks"),
        )
        .withColumn("change_value", F.expr("current_value - prior_close_value"))
    )


def _has_all_prices(bar_column: str) -> str:
    return all_not_null(
        f"{bar_column}.{price_column}" for price_column in _PRICE_COLUMNS
    )
