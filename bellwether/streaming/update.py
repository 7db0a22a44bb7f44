"""Streaming version of the daily run: updates bars, index bars and snapshots as records arrive.

Consecutive micro-batches are applied incrementally. A full refresh replays the whole history when there is no valid
prior state: on the first batch, after another job has written to the tables, and after any change to
memberships, share counts or which stocks and indexes are active.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bellwether.functions.dates import trailing_year
from bellwether.operators import incremental, index_levels
from bellwether.operators.bars import STOCK_SERIES
from bellwether.operators.ingest import SYMBOL_DAY
from bellwether.operators.keys import get_changed_rows, get_first_per_key
from bellwether.operators.listings import select_active_stocks, to_stocks
from bellwether.operators.memberships import get_active_memberships
from bellwether.operators.trading_days import (
    build_calendar_from_dates,
    date_array,
    collect_distinct_dates,
)
from bellwether.plans.common import append_bars, quarantine_records
from bellwether.runtime import (
    cached,
    checkpoint_rows,
    checkpoint_with_aggregate,
    run_concurrently,
)
from bellwether.sources.ids import note_highest_id
from bellwether.sources.months import rebalance_by_month
from bellwether.sources.records import parse_records
from bellwether.sources.tables import (
    BAR_RECORDS,
    BAR_VALUE_FIELDS,
    INDEX_MEMBERS,
    MARKET_INDEXES,
    OBSERVATIONS,
    REPLAYED_INDEX_BARS,
    STOCKS,
    Table,
)
from bellwether.sources.warehouse import Warehouse
from bellwether.streaming.runner import (
    FILES_PER_BATCH,
    read_file_stream,
    process_available,
)

STREAM_NAME = "update"

# Single-row state table, written last by each batch: table versions, checksum, calendar and latest received date.
PROGRESS = Table(
    "update_progress",
    {
        "versions": "array<int>",
        "checksum": "string",
        "dates": "array<date>",
        "received_on": "date",
    },
)

_MAINTAINED_TABLES = (OBSERVATIONS, STOCKS, MARKET_INDEXES, REPLAYED_INDEX_BARS)


def stream_update(
    spark: SparkSession,
    input_dir: str,
    records_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply the available bar records to the history, the replayed index bars and the stock and index snapshots.

    Bars written by other jobs are never overwritten. Records for the same symbol and day are deduplicated to the
    lowest id, regardless of arrival order. A late-arriving bar corrects its own day and the days forward-filled with
    the older price. Returns the replayed index bars, which are brought up to date even if there are no new records.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    initial_version = warehouse.version(PROGRESS)
    process_available(
        warehouse,
        STREAM_NAME,
        read_file_stream(spark, BAR_RECORDS, records_dir, files_per_batch),
        _apply_batch,
    )
    if warehouse.version(PROGRESS) == initial_version:
        progress = warehouse.read(PROGRESS).first()
        if not _can_update_incrementally(
            progress,
            warehouse,
            _compute_checksum(warehouse, warehouse.read_before(STOCKS)),
        ):
            _apply_batch(
                warehouse.labelled(f"{STREAM_NAME}-{uuid.uuid4()}"),
                BAR_RECORDS.empty(spark),
            )
    return warehouse.read(REPLAYED_INDEX_BARS)


def _apply_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    # Checkpoint the stocks: nearly every step needs them, and each read would re-merge earlier batches' snapshots.
    stocks = checkpoint_rows(warehouse.read_before(STOCKS))
    with cached(parse_records(batch)) as records:
        valid_records = records.filter("status = 'ok'")
        deduplicated = get_first_per_key(
            valid_records, SYMBOL_DAY, "record_id", BAR_VALUE_FIELDS
        )
        matched_bars = to_stocks(
            deduplicated, select_active_stocks(stocks, "marketsymbol"), "marketsymbol"
        )
        (
            (incoming_bars, incoming_dates),
            recent_start,
            received_on,
            progress,
            checksum,
            _,
        ) = run_concurrently(
            warehouse.spark,
            lambda: checkpoint_with_aggregate(
                matched_bars, "collect_set(observation_date)"
            ),
            lambda: incremental.choose_recent_start(valid_records),
            lambda: records.selectExpr(
                "max(least(CAST(received_at AS DATE), current_date()))"
            ).first()[0],
            warehouse.read_before(PROGRESS).first,
            lambda: _compute_checksum(warehouse, stocks),
            lambda: quarantine_records(warehouse, records, stocks),
        )
    is_incremental = _can_update_incrementally(progress, warehouse, checksum)
    stored_dates = (
        set(progress.dates) if is_incremental else _collect_stored_dates(warehouse)
    )
    dates = stored_dates.union(incoming_dates or ())
    received_on = max(
        filter(None, (received_on, progress and progress.received_on)), default=None
    )
    today = received_on or date.today()
    if not is_incremental:
        _run_full_refresh(warehouse, stocks, incoming_bars, dates, today)
    elif incoming_dates:
        _run_incremental_update(
            warehouse, stocks, incoming_bars, recent_start, stored_dates, dates, today
        )
    state = {
        "versions": F.lit([warehouse.version(table) for table in _MAINTAINED_TABLES]),
        "checksum": F.lit(checksum),
        "dates": date_array(dates),
        "received_on": F.lit(received_on),
    }
    warehouse.replace(PROGRESS, warehouse.spark.range(0, 1, 1, 1).withColumns(state))


def _compute_checksum(warehouse: Warehouse, stocks: DataFrame) -> str:
    """Return a checksum of all inputs to the index levels other than bars."""
    inputs = (
        (STOCKS, stocks, "id, inactive, shares_outstanding"),
        (MARKET_INDEXES, warehouse.read_before(MARKET_INDEXES), "id, inactive"),
        (INDEX_MEMBERS, warehouse.read_before(INDEX_MEMBERS), "index_id, stock_id"),
    )
    hashes = (
        df.selectExpr(f"xxhash64('{table.name}', {columns}) AS hash")
        for table, df, columns in inputs
    )
    return str(
        reduce(DataFrame.union, hashes)
        .selectExpr("sum(CAST(hash AS DECIMAL(38)))")
        .first()[0]
    )


def _can_update_incrementally(
    progress: Row | None, warehouse: Warehouse, checksum: str
) -> bool:
    versions = [warehouse.version_before(table) for table in _MAINTAINED_TABLES]
    return progress is not None and (progress.versions, progress.checksum) == (
        versions,
        checksum,
    )


def _collect_stored_dates(warehouse: Warehouse) -> set[date]:
    """Collect the history's dates. If the table is unmodified, the same scan finds the max id for the first append."""
    history = warehouse.read_before(OBSERVATIONS)
    if warehouse.version(OBSERVATIONS):
        return collect_distinct_dates(history)
    daily_max_ids, max_id = checkpoint_with_aggregate(
        history.groupBy("observation_date").agg(F.max("id").alias("id")), "max(id)"
    )
    note_highest_id(warehouse, OBSERVATIONS, max(max_id or 0, 0))
    return collect_distinct_dates(daily_max_ids)


def _run_full_refresh(
    warehouse: Warehouse,
    stocks: DataFrame,
    incoming_bars: DataFrame,
    dates: set[date],
    today: date,
) -> None:
    days = checkpoint_rows(
        incremental.overlay(warehouse.read_before(OBSERVATIONS), incoming_bars)
    )

    def store_indexes() -> None:
        bar_points = index_levels.compute_bar_points(
            incremental.get_updated_day_summaries(days), stocks
        )
        deltas = _compute_index_deltas(
            warehouse, index_levels.compute_stock_deltas(bar_points)
        )
        levels = index_levels.levels_from_deltas(
            deltas, build_calendar_from_dates(warehouse.spark, dates)
        )
        warehouse.replace(REPLAYED_INDEX_BARS, rebalance_by_month(levels))
        _store_index_snapshots(warehouse, max(dates, default=today), today)

    run_concurrently(
        warehouse.spark,
        store_indexes,
        *_build_stock_write_actions(warehouse, stocks, days, today),
    )


def _run_incremental_update(
    warehouse: Warehouse,
    stocks: DataFrame,
    incoming_bars: DataFrame,
    recent_start: date,
    stored_dates: set[date],
    dates: set[date],
    today: date,
) -> None:
    read_history = partial(warehouse.read_before, OBSERVATIONS)
    days = checkpoint_rows(
        incremental.overlay_affected_stocks(
            read_history, incoming_bars, recent_start, max(dates)
        )
    )
    # A new calendar date adds a bar to every index, no matter how late it arrives.
    recompute_start = min({recent_start} | (dates - stored_dates))
    cutoff_date = max(
        (day for day in stored_dates if day < recompute_start), default=date.min
    )

    def store_indexes() -> None:
        deltas = _compute_index_deltas(
            warehouse, incremental.compute_delta_corrections(days, stocks)
        )
        is_late = f"observation_date <= DATE '{cutoff_date}'"
        deltas, has_late_deltas = checkpoint_with_aggregate(
            deltas, f"bool_or({is_late})"
        )
        stored_bars = warehouse.read_before(
            REPLAYED_INDEX_BARS, (cutoff_date, date.max)
        )
        if has_late_deltas:
            older_bars = warehouse.read_before(REPLAYED_INDEX_BARS).filter(
                f"observation_date < DATE '{cutoff_date}'"
            )
            stored_bars = stored_bars.union(
                older_bars.join(
                    deltas.filter(is_late).select("index_id"), "index_id", "left_semi"
                )
            )
        corrected_bars = incremental.corrected_index_bars(
            stored_bars, deltas, build_calendar_from_dates(warehouse.spark, dates)
        )
        warehouse.upsert(REPLAYED_INDEX_BARS, corrected_bars)
        _store_index_snapshots(warehouse, max(dates), today)

    run_concurrently(
        warehouse.spark,
        store_indexes,
        *_build_stock_write_actions(warehouse, stocks, days, today),
    )


def _compute_index_deltas(warehouse: Warehouse, stock_deltas: DataFrame) -> DataFrame:
    memberships = get_active_memberships(
        warehouse.read_before(MARKET_INDEXES), warehouse.read(INDEX_MEMBERS)
    )
    return index_levels.compute_index_deltas(stock_deltas, memberships)


def _build_stock_write_actions(
    warehouse: Warehouse, stocks: DataFrame, days: DataFrame, today: date
) -> list[Callable[[], None]]:
    latest = incremental.latest_stock_snapshots(days, stocks)
    return [
        partial(_store_bars, warehouse, days),
        partial(_store_snapshots, warehouse, STOCKS, stocks, latest, today),
    ]


def _store_bars(warehouse: Warehouse, days: DataFrame) -> None:
    changes = checkpoint_rows(incremental.get_changed_bars(days))
    append_bars(warehouse, STOCK_SERIES, changes.filter("id IS NULL"))
    updates = changes.filter("id IS NOT NULL")
    if not updates.isEmpty():
        warehouse.upsert(OBSERVATIONS, updates)


def _store_index_snapshots(warehouse: Warehouse, last_day: date, today: date) -> None:
    latest = incremental.latest_index_snapshots(
        warehouse.read(REPLAYED_INDEX_BARS, trailing_year(last_day))
    )
    _store_snapshots(
        warehouse, MARKET_INDEXES, warehouse.read_before(MARKET_INDEXES), latest, today
    )


def _store_snapshots(
    warehouse: Warehouse,
    table: Table,
    before: DataFrame,
    latest: DataFrame,
    today: date,
) -> None:
    """Upsert the changed snapshots. A future ``refreshed_on`` is not recorded, as it would block the daily runs."""
    sanitized = latest.withColumn(
        "refreshed_on", F.when(F.col("refreshed_on") <= today, F.col("refreshed_on"))
    )
    warehouse.upsert(table, get_changed_rows(before, sanitized))
