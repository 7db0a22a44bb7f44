"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate that requires all of the columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each once per row regardless of downstream use.

    With ``withColumns``, Catalyst inlines an expression into every filter and lambda that references it, so a
    document would be parsed repeatedly. A single-row generator acts as an optimisation barrier.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def explode_matching_conditions(conditions: Mapping[str, str]) -> Column:
    """Build a generator expression that emits the name of each true SQL condition as a row."""
    name_exprs = ", ".join(
        f"if({condition}, {sql_text(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return F.expr(f"explode(split(nullif(concat_ws(' ', {name_exprs}), ''), ' '))")
