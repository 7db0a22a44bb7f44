"""Deduplication by key, keyed updates, and surrogate id generation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 16_384


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Iterable[str],
) -> DataFrame:
    """Return ``order_cols`` and ``value_cols`` from the last row per key, ordered by ``order_cols``.

    This uses an aggregate rather than a window, so partial aggregation deduplicates each key before the shuffle.
    """
    latest = F.max_by(F.struct(*order_cols, *value_cols), F.struct(*order_cols)).alias(
        "latest"
    )
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def get_first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    value_cols: Iterable[str],
    *agg_exprs: str,
) -> DataFrame:
    """Return ``id_col`` and ``value_cols`` from each key's lowest-id row, plus SQL ``agg_exprs`` over all its rows.

    Rows that share an id must be exact duplicates. One ``min_by`` per column then selects a consistent row and,
    unlike a struct, supports Spark's fast hash aggregate.
    """
    first_value_exprs = (
        f"min_by({column}, {id_col}) AS {column}" for column in value_cols
    )
    return df.groupBy(*key_cols).agg(
        *map(F.expr, (f"min({id_col}) AS {id_col}", *first_value_exprs, *agg_exprs))
    )


def update_matched(
    target: DataFrame, updates: DataFrame, key_col: str = "id"
) -> DataFrame:
    """Apply the values in ``updates``, including nulls, to ``target`` rows with a matching key. Never inserts."""
    update_cols = [column for column in updates.columns if column != key_col]
    joined = target.join(
        updates.select(key_col, F.struct(*update_cols).alias("_new")), key_col, "left"
    )
    return joined.selectExpr(
        *(
            (
                f"if(_new IS NULL, {column}, _new.{column}) AS {column}"
                if column in update_cols
                else column
            )
            for column in target.columns
        )
    )


def get_changed_rows(
    target: DataFrame, updates: DataFrame, key_col: str = "id"
) -> DataFrame:
    """Return only the rows that :func:`update_matched` would change, with their updated values."""
    update_cols = [column for column in updates.columns if column != key_col]
    joined = target.join(
        updates.select(key_col, F.struct(*update_cols).alias("_new")), key_col
    )
    changed_rows = joined.filter(
        " OR ".join(
            f"_new.{column} IS DISTINCT FROM {column}" for column in update_cols
        )
    )
    return changed_rows.select(
        *(
            f"_new.{column}" if column in update_cols else column
            for column in target.columns
        )
    )


def with_surrogate_ids(
    df: DataFrame, max_id: int, key_cols: Sequence[str]
) -> DataFrame:
    """Assign each row an ``id`` greater than ``max_id``. ``key_cols`` must uniquely identify the rows.

    Rows are hashed into buckets that are numbered in parallel, with bucket n using offsets n, n + ID_BUCKETS and so
    on. The ids are deterministic, so task retries produce the same values, and dense enough to avoid overflow.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    bucketed = df.withColumn(
        "_lane", F.expr(f"pmod(xxhash64({', '.join(key_cols)}), {ID_BUCKETS}) + 1")
    )
    return bucketed.withColumn(
        "id", max_id + row_index * ID_BUCKETS + F.col("_lane")
    ).drop("_lane")
