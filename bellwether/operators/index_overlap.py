"""Exact search for pairs of indexes with similar memberships, without an all-pairs comparison.

This is a set-similarity join with prefix and position filters (Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection", 2008). With every set sorted by ascending stock frequency, two similar sets
must share a stock in their prefixes, so widely held stocks rarely generate candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.operators.copies import PAIR_FAN_OUT, find_pairs_with_dedup
from bellwether.operators.listings import select_active_stocks
from bellwether.operators.skew import rank_in_groups, salted_join
from bellwether.runtime import checkpoint_rows

# Hashes can collide, so sets with equal hashes are verified member by member.
SET_HASH = "bit_xor(xxhash64(stock_id))"


def find_similar_indexes(
    memberships: DataFrame, stocks: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Find all pairs of indexes whose active members have a Jaccard similarity of at least ``min_overlap``."""
    if not 0 < min_overlap <= 1:
        raise ValueError("The overlap must be above 0 and at most 1.")
    membership_keys = memberships.select("index_id", "stock_id")
    active_members = checkpoint_rows(
        salted_join(
            membership_keys,
            select_active_stocks(stocks),
            ["stock_id"],
            "left_semi",
            salt_by=["index_id"],
        )
    )
    fingerprints = active_members.groupBy(F.col("index_id").alias("id")).agg(
        F.expr(f"array(count(*), {SET_HASH}) AS fingerprint"),
        F.expr("count(*) AS shared_stocks"),
        F.expr("1D AS overlap"),
    )

    def find_pairs(ids: DataFrame) -> DataFrame:
        distinct_sets = salted_join(
            active_members,
            ids.toDF("index_id"),
            ["index_id"],
            "left_semi",
            salt_by=["stock_id"],
        )
        return _find_similar_sets(distinct_sets, min_overlap)

    def find_collisions(candidates: DataFrame) -> DataFrame:
        """Return candidate duplicates with a member their original lacks. Sizes are equal, so a one-way check suffices."""
        candidate_members = salted_join(
            active_members.selectExpr("index_id AS id", "stock_id"),
            candidates,
            ["id"],
            salt_by=["stock_id"],
        )
        canonical_members = active_members.selectExpr(
            "index_id AS original", "stock_id"
        )
        return (
            candidate_members.join(
                canonical_members, ["original", "stock_id"], "left_anti"
            )
            .select("id")
            .distinct()
        )

    similar_pairs = find_pairs_with_dedup(fingerprints, find_pairs, find_collisions)
    return similar_pairs.toDF("index_id", "other_index_id", "shared_stocks", "overlap")


def _find_similar_sets(members: DataFrame, min_overlap: Fraction) -> DataFrame:
    stock_frequencies = members.groupBy("stock_id").agg(F.expr("count(*) AS holders"))
    members_with_frequency = salted_join(
        members, stock_frequencies, ["stock_id"], salt_by=["index_id"]
    )
    ranked = rank_in_groups(
        members_with_frequency, ["index_id"], [F.asc("holders"), F.asc("stock_id")]
    )
    sets = checkpoint_rows(
        ranked.selectExpr("index_id", "stock_id", "rank", "group_size AS size")
    )

    # Count the intersection row by row, so even the largest set is never collected into a single task.
    small_members = sets.selectExpr("index_id AS small_id", "stock_id")
    large_members = sets.selectExpr("index_id AS large_id", "stock_id")
    return (
        salted_join(
            small_members,
            _find_candidate_pairs(sets, min_overlap),
            ["small_id"],
            salt_by=["stock_id"],
        )
        .join(large_members, ["large_id", "stock_id"], "left_semi")
        .groupBy("small_id", "large_id", "both_sizes")
        .agg(F.expr("count(*) AS shared_stocks"))
        .filter(_meets_jaccard_threshold("shared_stocks", "both_sizes", min_overlap))
        .selectExpr(
            "small_id AS id",
            "large_id AS other_id",
            "shared_stocks",
            "shared_stocks / (both_sizes - shared_stocks) AS overlap",
        )
    )


def _meets_jaccard_threshold(
    intersection_size: str, size_sum: str, overlap: Fraction
) -> str:
    """Build an integer-only SQL predicate for ``intersection_size / (size_sum - intersection_size) >= overlap``."""
    return f"({intersection_size}) * {overlap.numerator + overlap.denominator} >= ({size_sum}) * {overlap.numerator}"


def _find_candidate_pairs(sets: DataFrame, overlap: Fraction) -> DataFrame:
    """Find pairs that could reach ``overlap`` if every stock after their first shared stock also matched."""

    def build_join_side(alias: str) -> DataFrame:
        suffix_lengths = sets.selectExpr(
            "stock_id", "index_id", "size", "size - rank + 1"
        )
        return suffix_lengths.toDF(
            "stock_id", f"{alias}_id", f"{alias}_size", f"{alias}_rest"
        )

    small_prefixes = build_join_side("small").filter(
        _meets_jaccard_threshold("small_rest", "2 * small_size", overlap)
    )
    large_prefixes = build_join_side("large").filter(
        _meets_jaccard_threshold("large_rest", "large_size + large_rest", overlap)
    )
    return (
        salted_join(
            large_prefixes,
            small_prefixes,
            ["stock_id"],
            salt_by=["large_id"],
            fan_out=PAIR_FAN_OUT,
        )
        .filter(
            "small_size < large_size OR small_size = large_size AND small_id < large_id"
        )
        .filter(
            _meets_jaccard_threshold(
                "least(small_rest, large_rest)", "small_size + large_size", overlap
            )
        )
        .selectExpr("small_id", "large_id", "small_size + large_size AS both_sizes")
        .distinct()
    )
