"""Skew-handling operators return the same rows as their standard equivalents, spread over more tasks."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bellwether.operators import index_overlap, skew
from bellwether.operators.index_overlap import find_similar_indexes
from bellwether.operators.components import connected_components
from bellwether.operators.keys import ID_BUCKETS, update_matched, with_surrogate_ids
from tests.support import assert_results_equal, rows_of


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 97 > 0 THEN id % 50 END AS key"
    return spark.range(4000).selectExpr("id", key_expr, "id % 7 AS amount")


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, skewed, how):
    lookup = spark.range(60).selectExpr("CAST(id % 30 AS INT) AS key", "id AS value")
    assert_results_equal(
        skew.salted_join(skewed, lookup, ["key"], how, salt_by=["id"]),
        skewed.join(lookup, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge, skewed):
    joined = skew.salted_join(
        skewed, spark.range(50).toDF("key"), ["key"], salt_by=["id"]
    )
    partition_ids = [
        pid
        for key, pid in rows_of(joined.select("key", F.spark_partition_id()))
        if key == 0
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4


def test_keys_beyond_salting_limit_still_join(spark, as_if_huge, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 2)
    lookup = spark.range(50).toDF("key")
    assert_results_equal(
        skew.salted_join(skewed, lookup, ["key"], salt_by=["id"]),
        skewed.join(lookup, "key"),
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full join"):
        skew.salted_join(skewed, skewed, ["key"], "full", salt_by=["id"])


def test_rank_in_groups_matches_window_ranking(as_if_huge, skewed):
    df = skewed.dropna()
    order = [F.desc("amount"), F.asc("id")]
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "rank": F.row_number().over(window.orderBy(order)).cast("bigint"),
            "amount_before": F.sum("amount").over(window.orderBy(order))
            - F.col("amount"),
            "group_size": F.count("id").over(window),
            "group_amount": F.sum("amount").over(window),
        }
    )
    ranked = skew.rank_in_groups(df, ["key"], order, "amount")
    assert_results_equal(ranked.select(expected.columns), expected)
    assert (
        len(
            {
                pid
                for key, _, pid in rows_of(
                    ranked.select("key", "rank", F.spark_partition_id())
                )
                if key == 0
            }
        )
        > 1
    )


def test_surrogate_ids_are_unique_dense_and_independent_of_partitioning(spark):
    df = spark.range(100_000).toDF("n")
    max_id = 2**40 + 4
    ids = rows_of(with_surrogate_ids(df, max_id, ["n"]), "id", "n")
    assert ids == rows_of(
        with_surrogate_ids(df.repartition(3), max_id, ["n"]), "id", "n"
    )
    assert len(dict(ids)) == 100_000
    assert 2**40 + 4 < ids[0][0] < ids[-1][0] < 2**40 + 30 * ID_BUCKETS


def test_update_matched_writes_nulls_and_never_inserts(spark):
    target = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "id bigint, changed string, kept string"
    )
    updates = spark.createDataFrame(
        [(1, None), (3, "new")], "id bigint, changed string"
    )
    assert rows_of(update_matched(target, updates)) == [(1, None, "x"), (2, "b", "y")]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(1000, 1300), 300)
    groups = [chain, list(range(2000, 2040))]
    edges = [
        (max(pair), min(pair)) for group in groups for pair in zip(group, group[1:])
    ]
    edges += [(999, leaf) for leaf in range(500)]
    groups.append([999, *range(500)])
    expected = sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )
    assert (
        rows_of(
            connected_components(
                spark.createDataFrame(edges, "child bigint, parent bigint")
            )
        )
        == expected
    )


@pytest.mark.parametrize("min_overlap", [Fraction(1, 2), Fraction(2, 7)])
def test_similar_indexes_with_duplicate_member_sets_and_stock_in_every_index(
    spark, as_if_huge, min_overlap
):
    rng = random.Random(0)
    member_sets = [
        {0, *rng.sample(range(16), rng.randrange(12))} for _ in range(80)
    ] + [{0, 1, 2, 3}] * 40
    rng.shuffle(member_sets)
    pairs = [
        (index_id, stock_id)
        for index_id, members in enumerate(member_sets)
        for stock_id in members
    ]
    memberships = spark.createDataFrame(pairs, "index_id bigint, stock_id bigint")
    result = find_similar_indexes(
        memberships, spark.range(16).selectExpr("id", "false AS inactive"), min_overlap
    )
    assert rows_of(result) == [
        (id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(member_sets), 2)
        if Fraction(len(a & b), len(a | b)) >= min_overlap
    ]


def test_indexes_with_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(index_overlap, "SET_HASH", "0L")
    member_sets = {1: (1, 2, 3), 2: (4, 5, 6), 3: (4, 5, 6), 4: (1, 2, 7), 5: (1, 2, 3)}
    pairs = [
        (index_id, stock_id)
        for index_id, members in member_sets.items()
        for stock_id in members
    ]
    memberships = spark.createDataFrame(pairs, "index_id bigint, stock_id bigint")
    result = find_similar_indexes(
        memberships,
        spark.range(8).selectExpr("id", "false AS inactive"),
        Fraction(1, 2),
    )
    assert rows_of(result) == [
        (1, 4, 2, 0.5),
        (1, 5, 3, 1.0),
        (2, 3, 3, 1.0),
        (4, 5, 2, 0.5),
    ]


@pytest.mark.parametrize(
    ("words", "most_suspects"), [(1, 4000), (skew.SIEVE_WORDS, 200)]
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_all_rows(
    skewed, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    lookup = skewed.filter("id < 200")
    candidates, unmatched = map(
        rows_of, skew.split_by_bloom_filter(skewed, lookup, ["key", "id"])
    )
    assert set(rows_of(lookup)) <= set(candidates) and len(candidates) <= most_suspects
    assert sorted(candidates + unmatched) == rows_of(skewed)


def test_history_is_prefiltered_by_key_when_batch_is_too_large_to_broadcast(
    spark, as_if_huge
):
    history = spark.range(4000).selectExpr(
        "id DIV 10 AS stock_id", "date_from_unix_date(id % 10) AS observation_date"
    )
    batch = history.filter("stock_id < 20")
    assert_results_equal(
        skew.prefilter_stored_rows(batch, history, history.columns)[1], batch
    )
