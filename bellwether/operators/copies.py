"""Run pair searches on deduplicated entities, then expand the results to include the duplicates.

This avoids repeatedly generating and verifying candidate pairs for large groups of identical indexes or series.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.operators.keys import update_matched
from bellwether.operators.skew import salted_join
from bellwether.runtime import checkpoint_rows

# The pair count is quadratic in group size, so pair joins start salting at smaller group sizes.
PAIR_FAN_OUT = 1_000


def find_pairs_with_dedup(
    entities: DataFrame,
    find_pairs: Callable[[DataFrame], DataFrame],
    find_collisions: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return all pairs (``id``, higher ``other_id``, metrics) that ``find_pairs`` would find without deduplication.

    ``entities`` has an ``id``, a content ``fingerprint``, and the metrics each entity scores against an identical one.
    ``find_pairs`` takes the ids to compare and returns each pair once, with the same metric columns.
    ``find_collisions`` takes candidate duplicates (``id``, ``original``) and returns the distinct ids whose content
    differs from their original's.
    """
    entities = checkpoint_rows(entities)
    canonical_ids = entities.groupBy("fingerprint").agg(F.min("id").alias("original"))
    mapped_entities = checkpoint_rows(
        salted_join(entities, canonical_ids, ["fingerprint"], salt_by=["id"]).drop(
            "fingerprint"
        )
    )
    collisions = find_collisions(
        mapped_entities.filter("id != original").select("id", "original")
    )
    mapped_entities = checkpoint_rows(
        update_matched(mapped_entities, collisions.selectExpr("id", "id AS original"))
    )
    canonical_entities = mapped_entities.filter("id = original")
    pairs = find_pairs(canonical_entities.select("id")).unionByName(
        canonical_entities.withColumnRenamed("original", "other_id")
    )
    output_columns = pairs.columns
    for id_column in ("id", "other_id"):
        members = mapped_entities.selectExpr("original", f"id AS {id_column}")
        keyed_pairs = pairs.withColumn(
            f"original_{id_column}", F.col(id_column)
        ).withColumnRenamed(id_column, "original")
        pairs = salted_join(
            members,
            keyed_pairs,
            ["original"],
            salt_by=[id_column],
            fan_out=PAIR_FAN_OUT,
        ).drop("original")
    ordered_ids = {
        "id": F.least("id", "other_id"),
        "other_id": F.greatest("id", "other_id"),
    }
    return (
        pairs.filter("original_id != original_other_id OR id < other_id")
        .withColumns(ordered_ids)
        .select(output_columns)
    )
