"""Key and column constraints that a relational database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bellwether.functions.expressions import explode_matching_conditions
from bellwether.operators.skew import salted_join

# The tables referenced by the ``stock_id`` and ``index_id`` foreign keys.
PARENT_TABLES = {"stock": "stocks", "index": "market_indexes"}
# Narrow decimal columns are declared as DECIMAL(10, 2).
NARROW_DECIMAL_LIMIT = 100_000_000


@dataclass(frozen=True)
class Constraints:
    required: tuple[str, ...]
    natural_key: tuple[str, ...] = ()
    parents: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    narrow_decimals: bool = False


CONSTRAINTS = {
    "stocks": Constraints(
        required=("id", "market", "symbol", "marketsymbol", "company", "inactive"),
        natural_key=("marketsymbol",),
        max_lengths={"market": 10, "symbol": 20, "marketsymbol": 32, "company": 100},
        narrow_decimals=True,
    ),
    "observations": Constraints(
        required=("id", "stock_id"),
        natural_key=("stock_id", "observation_date"),
        parents=("stock",),
        narrow_decimals=True,
    ),
    "market_indexes": Constraints(
        required=("id", "index_name", "short_name", "inactive"),
        max_lengths={"index_name": 100, "short_name": 10},
        narrow_decimals=True,
    ),
    "index_members": Constraints(
        required=("id", "index_id", "stock_id"),
        natural_key=("index_id", "stock_id"),
        parents=("stock", "index"),
    ),
    "index_observations": Constraints(
        required=("id", "index_id"),
        natural_key=("index_id", "observation_date"),
        parents=("index",),
    ),
}


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``table_name``, row ``id`` and violated ``rule_name`` across the five stored tables."""
    all_violations = (
        violations.selectExpr(f"'{table_name}' AS table_name", "id", "rule_name")
        for table_name, constraints in CONSTRAINTS.items()
        for violations in _find_table_violations(
            tables[table_name], constraints, tables
        )
    )
    return reduce(DataFrame.union, all_violations)


def mark_for_purge(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a ``cause`` column to each table with the reason to delete the row, or null to keep it.

    The cause identifies the inactive entity that the row represents or references: ``stock``, ``index`` or ``both``.
    """
    marked_tables = {
        table_name: tables[table_name].withColumn(
            "cause", F.expr(f"if(inactive, '{entity}', NULL)")
        )
        for entity, table_name in PARENT_TABLES.items()
    }
    for table_name, constraints in CONSTRAINTS.items():
        if not constraints.parents:
            continue
        df = tables[table_name].withColumn("cause", F.lit(None).cast("string"))
        for entity in constraints.parents:
            inactive_parents = (
                tables[PARENT_TABLES[entity]]
                .filter("inactive")
                .selectExpr(f"id AS {entity}_id", "inactive")
            )
            cause = F.expr(
                f"CASE WHEN inactive IS NULL THEN cause WHEN cause IS NULL THEN '{entity}' ELSE 'both' END"
            )
            df = salted_join(
                df, inactive_parents, [f"{entity}_id"], "left", salt_by=["id"]
            )
            df = df.withColumn("cause", cause).drop("inactive")
        marked_tables[table_name] = df
    return marked_tables


def _find_table_violations(
    df: DataFrame, constraints: Constraints, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    yield df.select(
        "id",
        explode_matching_conditions(_build_row_rules(df, constraints)).alias(
            "rule_name"
        ),
    )
    duplicate_ids = df.groupBy("id").count().filter("count > 1 AND id IS NOT NULL")
    yield duplicate_ids.withColumn("rule_name", F.lit("repeated_id"))
    for entity in constraints.parents:
        parent_ids = tables[PARENT_TABLES[entity]].selectExpr(f"id AS {entity}_id")
        orphans = salted_join(
            df, parent_ids, [f"{entity}_id"], "left_anti", salt_by=["id"]
        )
        yield orphans.withColumn("rule_name", F.lit(f"orphan_{entity}"))
    if key_cols := constraints.natural_key:
        rows_with_key = df.dropna(subset=list(key_cols))
        key_counts = rows_with_key.groupBy(*key_cols).agg(
            F.expr("min(id) AS first_id"), F.expr("count(*) AS copies")
        )
        duplicate_keys = key_counts.filter("copies > 1")
        duplicate_rows = salted_join(
            rows_with_key, duplicate_keys, key_cols, salt_by=["id"]
        ).filter("id > first_id")
        yield duplicate_rows.withColumn("rule_name", F.lit("repeated_key"))


def _build_row_rules(df: DataFrame, constraints: Constraints) -> dict[str, str]:
    decimal_cols = [
        column.name for column in df.schema if isinstance(column.dataType, DecimalType)
    ]
    rules = {
        "missing_required": [f"{column} IS NULL" for column in constraints.required],
        "too_long": [
            f"length({column}) > {max_length}"
            for column, max_length in constraints.max_lengths.items()
        ],
        "precision": [
            f"{column} != round({column}, 2) OR abs({column}) >= {NARROW_DECIMAL_LIMIT}"
            for column in decimal_cols
            if constraints.narrow_decimals
        ],
    }
    return {
        rule: " OR ".join(conditions)
        for rule, conditions in rules.items()
        if conditions
    }
