"""Skew-resistant joins and rankings that stay parallel when one key holds a large share of the rows.

Hot keys are expected here: a composite index contains every stock, one market contains half of them, and a
stock can have many duplicate stored or delivered rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellwether.runtime import checkpoint_rows, estimate_size_bytes, is_broadcastable

ROWS_PER_TASK = 1_000_000
SAMPLES_PER_TASK = 100
MAX_SALTED_KEYS = 1024
MAX_SALTS = 4096
MAX_BROADCAST_KEYS = 1_000_000
SIEVE_WORDS = 2**20
# Approximate minimum Parquet size of a row with a unique id.
MIN_ROW_BYTES = 4


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    fan_out: int = 1,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)``, salting the hot keys of ``rows`` to spread them across tasks.

    Adaptive query execution does not split a skewed join next to an aggregate or window on the join key, which is
    how most lookups are built. Key frequencies are therefore estimated first, from ``rows`` or a cheaper ``sized_by``
    with the same frequencies. Hot keys are salted with a hash of ``salt_by``, which is deterministic across task
    retries, and only their lookup rows are replicated. ``fan_out`` is the work per input row, measured in rows.

    Estimation is skipped if the lookup is small enough to broadcast or the rows fit in a single task.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows.")
    if fan_out == 1 and how != "right" and is_broadcastable(lookup):
        return rows.join(lookup, list(on), how)
    dtypes = dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST({column} AS {dtypes[column]})' for column in on)})"
    )
    hot_keys = _estimate_salt_counts(
        (rows if sized_by is None else sized_by),
        key_hash,
        max(ROWS_PER_TASK // fan_out, 1),
    )
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    salt_count = f"coalesce(try_element_at(map({', '.join(f'{key}L, {count}L' for key, count in hot_keys)}), {key_hash}), 1)"
    salted_rows = rows.selectExpr(
        "*", f"pmod(xxhash64({', '.join(salt_by)}), {salt_count}) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0L, {salt_count} - 1)) AS _salt"
    )
    if how != "right":
        return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
    unmatched = lookup.join(rows.select(*on).distinct(), list(on), "left_anti")
    joined = replicated_lookup.join(salted_rows, [*on, "_salt"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select(*dict.fromkeys([*on, *rows.columns, *lookup.columns]))


def prefilter_stored_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``incoming`` and the ``stored`` rows that may match its keys, without shuffling ``stored``.

    No matching row is dropped. Without this filter, one late-arriving row in a small batch would send the whole table
    through the merge. Broadcasts the key hashes or, if there are too many, the batch's distinct dates and a Bloom
    filter of its keys.
    """
    if is_broadcastable(stored):
        return incoming, stored
    incoming = checkpoint_rows(incoming)
    if incoming.count() <= MAX_BROADCAST_KEYS:
        key_hashes = F.broadcast(incoming.select(F.xxhash64(*key).alias("_hash")))
        return incoming, stored.join(
            key_hashes, F.xxhash64(*key) == F.col("_hash"), "left_semi"
        )
    if "observation_date" in key:
        dates = F.broadcast(incoming.selectExpr("observation_date AS _date").distinct())
        stored = stored.join(
            dates, F.col("observation_date") == F.col("_date"), "left_semi"
        )
    return incoming, split_by_bloom_filter(stored, incoming, key)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches of ``keys_df``.

    Broadcasts a Bloom filter of at most ``SIEVE_WORDS`` 64-bit words, regardless of the key count. More keys only
    add false positives, which a subsequent exact join must remove. Both sides need the same key types; nulls match.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod({key_hash}, {SIEVE_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    might_contain = F.expr(f"{word_index} = _word AND (~_bits & ({bit_mask})) = 0")
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def filter_history_by_stocks(
    history: DataFrame, stocks: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Filter the history to ``stocks``, a checkpointed DataFrame. If it is small, the history is not shuffled.

    With ``keep_others``, ``stocks`` must have one row per stock. All history rows are then kept, and ``chosen`` is
    null in the unmatched ones.
    """
    stock_ids = stocks.select("stock_id")
    how = "left_semi"
    if keep_others:
        stock_ids = stock_ids.withColumn("chosen", F.lit(True))
        how = "left"
    if stock_ids.count() <= MAX_BROADCAST_KEYS:
        return history.join(F.broadcast(stock_ids), "stock_id", how)
    return salted_join(history, stock_ids.distinct(), ["stock_id"], how, salt_by=["id"])


def rank_in_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    amount_expr: str = "1",
) -> DataFrame:
    """Compute ranks and a running total of ``amount_expr`` per group, without sending a whole group to one task.

    Adds ``rank`` (1-based), ``amount_before`` (the sum over preceding rows), ``group_size`` and ``group_amount``.
    ``order`` must have no ties. Rows are range-partitioned and ranked within each partition, then offset by the
    group's totals in preceding partitions. Range boundaries are sampled, so the partitioned rows are checkpointed
    before being read twice.
    """
    partitioned = checkpoint_rows(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("_slice")
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(F.expr("count(*) AS size"), F.expr(f"sum({amount_expr}) AS amount"))
        .select(
            *group_cols,
            "_slice",
            (F.sum("size").over(cumulative_window) - F.col("size")).alias(
                "_rows_before"
            ),
            (F.sum("amount").over(cumulative_window) - F.col("amount")).alias(
                "_amount_before"
            ),
            F.sum("size").over(group_window).alias("group_size"),
            F.sum("amount").over(group_window).alias("group_amount"),
        )
    )
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    preceding_sum = F.expr(f"sum({amount_expr})").over(
        partition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.join(offsets, [*group_cols, "_slice"])
        .withColumns(
            {
                "rank": F.col("_rows_before") + F.row_number().over(partition_window),
                "amount_before": F.col("_amount_before")
                + F.coalesce(preceding_sum, F.lit(0)),
            }
        )
        .drop("_slice", "_rows_before", "_amount_before")
    )


def _estimate_salt_counts(
    rows: DataFrame, key_hash: str, rows_per_task: int
) -> list[tuple[int, int]]:
    """Return (key hash, salt count) pairs for up to ``MAX_SALTED_KEYS`` hot keys.

    Any key beyond that limit holds under 0.1% of the rows. Frequencies are estimated from a sample, as in Spark's
    range partitioning. They affect only the partitioning, not the join result.
    """
    if estimate_size_bytes(rows) <= rows_per_task * MIN_ROW_BYTES:
        return []
    samples_per_task = min(SAMPLES_PER_TASK, rows_per_task)
    salt_counts = (
        rows.selectExpr(f"{key_hash} AS key")
        .sample(samples_per_task / rows_per_task, seed=0)
        .groupBy("key")
        .agg(
            F.expr(f"least(ceil(count(*) / {samples_per_task}), {MAX_SALTS}) AS salts")
        )
    )
    return (
        salt_counts.filter("salts > 1").orderBy(F.desc("salts")).take(MAX_SALTED_KEYS)
    )
