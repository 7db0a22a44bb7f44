"""Jobs that restore legacy backups into ``restored_<table>`` tables with the current schema."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from bellwether.plans.common import get_rejected_rows
from bellwether.runtime import run_concurrently
from bellwether.sources import legacy
from bellwether.sources.tables import LEGACY_ROWS, Table
from bellwether.sources.warehouse import Warehouse

REJECTED_LEGACY_ROWS = Table(
    "rejected_legacy_rows",
    {"row_id": "bigint", "model_name": "string", "layout": "int", "reason": "string"},
    key=("row_id",),
)

# Legacy ids are not unique across backups, so restored rows keep row_id as their identifier.
RESTORED_TABLES = {
    name: Table(
        f"restored_{model.table.name}",
        {
            "row_id": "bigint",
            **{column: model.table.fields[column] for column in model.table.columns},
        },
    )
    for name, model in legacy.LEGACY_MODELS.items()
}


def upgrade_legacy_stocks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate legacy stock rows from any schema version to the current one."""
    return _restore_legacy_tables(
        Warehouse.open(spark, input_dir, output_dir), "stock"
    )[0]


def upgrade_legacy_indexes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate legacy index rows from any schema version to the current one."""
    return _restore_legacy_tables(
        Warehouse.open(spark, input_dir, output_dir), "index"
    )[0]


def upgrade_legacy_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate legacy stock bars, index bars and memberships to the current schemas, and return their union."""
    model_names = ("observation", "index_observation", "member")
    restored_dfs = _restore_legacy_tables(
        Warehouse.open(spark, input_dir, output_dir), *model_names
    )
    tagged_dfs = (
        df.selectExpr("*", f"'{name}' AS model_name")
        for name, df in zip(model_names, restored_dfs)
    )
    ohlc_exprs = (
        f"CAST(coalesce({prefix}_price, {prefix}_value) AS DECIMAL(22,4)) AS {prefix}_value"
        for prefix in ("open", "high", "low", "close")
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    ).selectExpr(
        "row_id",
        "model_name",
        "id",
        "stock_id",
        "index_id",
        "observation_date",
        "volume",
        *ohlc_exprs,
    )


def _restore_legacy_tables(warehouse: Warehouse, *model_names: str) -> list[DataFrame]:
    """Write each model's valid rows to its table, quarantine the rest, and return the restored tables."""
    legacy_rows = warehouse.read(LEGACY_ROWS)
    upgraded_dfs = {
        name: legacy.upgrade_legacy_rows(legacy_rows, name) for name in model_names
    }
    rejected_dfs = (
        get_rejected_rows(df).select(REJECTED_LEGACY_ROWS.columns)
        for df in upgraded_dfs.values()
    )
    rejected_rows = reduce(DataFrame.union, rejected_dfs)
    *restored_dfs, _ = run_concurrently(
        warehouse.spark,
        *(
            partial(
                warehouse.replace, RESTORED_TABLES[name], df.filter("status = 'ok'")
            )
            for name, df in upgraded_dfs.items()
        ),
        partial(warehouse.upsert, REJECTED_LEGACY_ROWS, rejected_rows),
    )
    return restored_dfs
