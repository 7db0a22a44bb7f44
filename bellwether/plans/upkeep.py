"""Data quality checks and maintenance jobs for the stored tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from bellwether.operators import (
    audits,
    bars,
    integrity,
    issuers,
    listings,
    trading_days,
)
from bellwether.plans.sample_dates import LAST_FINISHED_DAY
from bellwether.runtime import run_concurrently
from bellwether.sources.months import rebalance_by_month
from bellwether.sources.tables import (
    MARKET_INDEXES,
    OBSERVATIONS,
    STOCKS,
    STORED_TABLES,
    Table,
)
from bellwether.sources.warehouse import Warehouse, read_table, read_tables

CONSTRAINT_VIOLATIONS = Table(
    "constraint_violations",
    {"table_name": "string", "id": "bigint", "rule_name": "string"},
)
PURGED_ROWS = Table(
    "purged_rows",
    {"table_name": "string", "id": "bigint", "cause": "string"},
    key=("table_name", "id"),
)
REJECTED_OBSERVATIONS = Table(
    "rejected_observations", {**OBSERVATIONS.fields, "reason": "string"}, key=("id",)
)


def constraint_violations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report stored rows that violate a key, not-null, length or precision constraint."""
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    return warehouse.replace(
        CONSTRAINT_VIOLATIONS, integrity.find_violations(_read_stored_tables(warehouse))
    )


def cascade_delete_inactive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete inactive stocks and indexes along with their bars and memberships, and return the purge log.

    Parent tables are written last, so a rerun after a failure can still find the inactive parents and child
    rows are never orphaned.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    marked_dfs = integrity.mark_for_purge(_read_stored_tables(warehouse))
    log_dfs = (
        df.selectExpr(f"'{name}' AS table_name", "id", "cause")
        for name, df in marked_dfs.items()
    )
    purge_log = warehouse.upsert(
        PURGED_ROWS, reduce(DataFrame.union, log_dfs).filter("cause IS NOT NULL")
    )

    parent_tables = (STOCKS, MARKET_INDEXES)
    for tables in (
        [table for table in STORED_TABLES if table not in parent_tables],
        parent_tables,
    ):
        writes = (
            partial(
                warehouse.replace, table, marked_dfs[table.name].filter("cause IS NULL")
            )
            for table in tables
        )
        run_concurrently(spark, *writes)
    return purge_log


def compact_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stored bar history to one row per stock and day, and return it with each day's copy count.

    Rows with a null date and duplicates that conflict with the retained row are quarantined first.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    observations = warehouse.read(OBSERVATIONS)
    compacted_bars = bars.compact_bars(observations)
    warehouse.upsert(
        REJECTED_OBSERVATIONS,
        audits.find_compaction_losses(observations, compacted_bars),
    )
    warehouse.replace(OBSERVATIONS, rebalance_by_month(compacted_bars))
    return compacted_bars.drop(*OBSERVATIONS.bookkeeping)


def bar_sanity_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List stored bars with invalid values before they affect ranges and index levels."""
    return audits.find_invalid_bars(read_table(spark, input_dir, OBSERVATIONS))


def snapshot_drift_audit(
    spark: SparkSession, input_dir: str, as_of: date = LAST_FINISHED_DAY
) -> DataFrame:
    """Find stock snapshots that are inconsistent with the bar history or with their own price and share count."""
    return audits.find_snapshot_drift(
        *read_tables(spark, input_dir, STOCKS, OBSERVATIONS), as_of
    )


def missing_bar_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ranges of consecutive trading days on which an active stock has no bar, for backfilling."""
    return trading_days.find_missing_bar_gaps(
        *read_tables(spark, input_dir, OBSERVATIONS, STOCKS)
    )


def issuer_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group stock rows by issuer to detect double counting."""
    return issuers.resolve_issuers(read_table(spark, input_dir, STOCKS))


def display_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the display label used in reports for each stock and index."""
    return listings.build_display_labels(
        *read_tables(spark, input_dir, STOCKS, MARKET_INDEXES)
    )


def _read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table.name: warehouse.read(table) for table in STORED_TABLES}
