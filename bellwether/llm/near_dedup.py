"""Cluster near-duplicate documents with b-bit MinHash, without materialising all pairs in a group.

1. Documents with identical shingle sets are represented by their smallest id.
2. Sets that share an LSH bucket are candidates. Buckets with the same smallest id, the *pivot*, are merged into one
   *group*, so documents that share many bands are compared roughly once.
3. Each group is compared in *tiles* of bounded size. Pairs are pruned by signature and verified on the full shingle
   sets, and each task emits only a spanning forest. Large groups have multiple tiles, each containing the pivot.
4. Cross-tile pairs matter only if they are in different components. Only members outside a large group's main
   component are therefore compared with the rest, and only if enough of their shingles occur in other components.
   This keeps the cost linear for both near-identical copies and shared boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.batches import Columns, map_batches, map_groups
from bellwether.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from bellwether.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    filter_by_keys,
    select_with_key,
    exclude_by_keys,
)
from bellwether.llm.minhash import MinHasher
from bellwether.operators.components import connected_components
from bellwether.operators.skew import salted_join, split_by_bloom_filter
from bellwether.runtime import checkpoint_rows, register_module_by_value, stored

register_module_by_value(__name__)

# A tile holds one or two blocks. The shingle limit bounds its memory use; the member limit bounds its comparisons.
SHINGLES_PER_BLOCK = 600_000
BLOCK_MEMBERS = 256

_SKETCH_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, n_shingles bigint, fingerprint binary, signature array<bigint>, bands array<bigint>"


def find_near_duplicates(
    documents: DataFrame, hasher: MinHasher | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents are linked if the Jaccard similarity of their full shingle sets meets the hasher's threshold (by
    default 0.8 on five-word shingles). ``component_id`` is the smallest id in the connected component, and that
    document is kept. Every link is verified, and the false negative rate is at most about the hasher's ``miss_rate``.

    Rows with a null id, a null text or no words are never linked and are always kept. Duplicate rows get the same
    result. Different texts with the same id are treated as one graph node, except that an exact duplicate only
    inherits its original's component. Empty input produces empty output, and other columns are ignored.
    """
    return _label_duplicates(documents, hasher or MinHasher()).drop("variant")


def drop_near_duplicates(
    documents: DataFrame, hasher: MinHasher | None = None
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with all columns, deduplicated on id and text."""
    key_counts = (
        _label_duplicates(documents, hasher or MinHasher())
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicate_keys = stored(key_counts.filter("NOT kept OR count > 1"))
    if (retained_keys := duplicate_keys.filter("kept")).isEmpty():
        return exclude_by_keys(documents, duplicate_keys)
    return exclude_by_keys(documents, duplicate_keys).union(
        filter_by_keys(documents, retained_keys).dropDuplicates(["doc_id", "text"])
    )


def _label_duplicates(documents: DataFrame, hasher: MinHasher) -> DataFrame:
    texts = select_with_key(documents, "text")
    sketches = checkpoint_rows(
        map_batches(texts, partial(_compute_sketches, hasher), _SKETCH_SCHEMA)
    )
    is_comparable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = checkpoint_rows(
        sketches.filter(is_comparable)
        .groupBy("fingerprint")
        .agg(
            F.expr(
                "min(struct(doc_id, variant, n_shingles, signature, bands)) AS first"
            )
        )
        .select("fingerprint", "first.*")
    )
    roots = _find_components(distinct_sets, texts, hasher)
    set_components = _with_component(
        distinct_sets.select("fingerprint", "doc_id"), roots
    ).drop("doc_id")
    rows = sketches.select(*DOCUMENT_KEY, "n_shingles", "fingerprint")
    labelled = salted_join(
        rows.filter(is_comparable),
        set_components,
        ["fingerprint"],
        salt_by=DOCUMENT_KEY,
    )
    return labelled.unionByName(
        rows.filter(~is_comparable).withColumn("component", F.col("doc_id"))
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Map each linked document (``child``) to the smallest id in its connected component (``parent``)."""
    buckets = distinct_sets.select("doc_id", F.explode("bands").alias("band"))
    pivots = checkpoint_rows(
        buckets.groupBy("band")
        .agg(F.expr("min(doc_id) AS pivot"), F.expr("count(*) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    members = checkpoint_rows(
        salted_join(buckets, pivots, ["band"], salt_by=["doc_id"])
        .drop("band")
        .distinct()
    )
    member_sketches = distinct_sets.select(
        *DOCUMENT_KEY, "n_shingles", "signature"
    ).join(members, "doc_id", "left_semi")
    prefiltered_texts, _ = split_by_bloom_filter(texts, members, ["doc_id"])
    candidates = checkpoint_rows(
        prefiltered_texts.join(member_sketches, list(DOCUMENT_KEY)).distinct()
    )

    member_sizes = members.join(candidates.select("doc_id", "n_shingles"), "doc_id")
    large_groups = stored(
        member_sizes.groupBy("pivot")
        .agg(_count_blocks("true").alias("blocks"))
        .filter("blocks > 1")
    )
    tiles_expr = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    tile_assignments = (
        salted_join(members, large_groups, ["pivot"], "left", salt_by=["doc_id"])
        .fillna({"blocks": 1})
        .selectExpr(
            "pivot", "doc_id", "doc_id AS component", f"explode({tiles_expr}) AS tile"
        )
    )
    roots = connected_components(
        _find_component_edges(tile_assignments, candidates, hasher)
    )
    if large_groups.isEmpty():
        return roots
    large_group_members = _with_component(
        salted_join(
            member_sizes, large_groups, ["pivot"], "left_semi", salt_by=["doc_id"]
        ),
        roots,
    )
    edges = checkpoint_rows(
        _find_component_edges(
            _assign_cross_block_tiles(
                checkpoint_rows(large_group_members), candidates, hasher
            ),
            candidates,
            hasher,
        )
    )
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _assign_cross_block_tiles(
    members: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Assign tiles pairing eligible members outside a group's main component with that component and each other."""
    main_components = members.groupBy("pivot", "component").count().groupBy("pivot")
    main_components = main_components.agg(
        F.expr("max_by(component, struct(count, component)) AS main"),
        F.expr("count(*) AS components"),
    )
    flagged_members = checkpoint_rows(
        salted_join(
            members,
            main_components.filter("components > 1"),
            ["pivot"],
            salt_by=["doc_id"],
        ).selectExpr(
            "pivot", "doc_id", "n_shingles", "component", "component != main AS outside"
        )
    )
    eligible = flagged_members.filter("outside").join(
        _filter_cross_component_candidates(flagged_members, candidates, hasher),
        "doc_id",
        "left_semi",
    )
    to_compare = checkpoint_rows(
        flagged_members.filter("NOT outside").unionByName(eligible)
    )
    block_counts = to_compare.groupBy("pivot").agg(
        _count_blocks("outside").alias("n_out"),
        _count_blocks("NOT outside").alias("n_in"),
    )
    return (
        salted_join(
            to_compare, block_counts.filter("n_out > 0"), ["pivot"], salt_by=["doc_id"]
        )
        .selectExpr(
            "*",
            "if(outside, pmod(xxhash64(doc_id), n_out), n_out + pmod(xxhash64(doc_id), n_in)) AS own",
            "explode(sequence(0, if(outside, n_out + n_in, n_out) - 1)) AS other",
        )
        .selectExpr(
            "pivot",
            "doc_id",
            "component",
            "array(least(own, other), greatest(own, other)) AS tile",
        )
    )


def _filter_cross_component_candidates(
    members: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return ``outside`` members whose fraction of shingles found in any other component meets the threshold."""
    documents = members.groupBy("doc_id", "component").agg(
        F.expr("bool_or(outside) AS outside")
    )
    texts = checkpoint_rows(candidates.join(documents, "doc_id").drop("signature"))
    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, component bigint, n_shingles bigint, shingle bigint"
    )
    explode_shingles = partial(_explode_shingles, hasher)
    # Without this checkpoint, AQE cannot split partitions skewed by frequent shingles in the join below.
    shared_shingles = checkpoint_rows(
        map_batches(texts, explode_shingles, schema)
        .groupBy("shingle")
        .agg(F.expr("min(component) < max(component) AS shared"))
        .filter("shared")
    )
    return (
        map_batches(texts.filter("outside"), explode_shingles, schema)
        .join(shared_shingles, "shingle", "left_semi")
        .groupBy(*DOCUMENT_KEY, "n_shingles")
        .count()
        .filter(
            f"{hasher.threshold.denominator} * count >= {hasher.threshold.numerator} * n_shingles"
        )
    )


def _find_component_edges(
    tile_assignments: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Compare documents within each tile and emit an edge from each ``component`` to the smallest connected one."""
    tiles = tile_assignments.selectExpr(
        "xxhash64(pivot, tile) AS tile", "doc_id", "component"
    ).join(candidates, "doc_id")
    rows = tiles.select("tile", "component", "signature", "text")
    return map_groups(
        rows,
        "tile",
        partial(_compare_within_tiles, hasher),
        "child bigint, parent bigint",
    )


def _count_blocks(condition: str) -> Column:
    weight_expr = f"greatest(n_shingles, {SHINGLES_PER_BLOCK // BLOCK_MEMBERS})"
    return F.expr(
        f"ceil(sum(if({condition}, {weight_expr}, 0)) / {SHINGLES_PER_BLOCK})"
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("child", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("parent", "doc_id")).drop("parent")


def _compute_sketches(hasher: MinHasher, batch: pa.RecordBatch) -> Iterator[Columns]:
    shingles, offsets = hasher.hashed_sets(batch["text"])
    minima = hasher.minima(shingles, offsets)
    yield {name: batch[name] for name in DOCUMENT_KEY} | {
        "n_shingles": np.diff(offsets),
        "fingerprint": list(
            map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
        ),
        "signature": list(hasher.signatures(minima)),
        "bands": list(hasher.band_keys(minima)),
    }


def _explode_shingles(hasher: MinHasher, batch: pa.RecordBatch) -> Iterator[Columns]:
    shingles, offsets = hasher.hashed_sets(batch["text"])
    row_ids = parent_indices(np.diff(offsets))
    passthrough_columns = {
        name: batch[name].take(row_ids)
        for name in (*DOCUMENT_KEY, "component", "n_shingles")
    }
    yield passthrough_columns | {"shingle": shingles.view(np.int64)}


def _compare_within_tiles(
    hasher: MinHasher, batch: pa.RecordBatch
) -> Iterator[Columns]:
    shingles, offsets = hasher.exact_sets(batch["text"])
    sizes = np.diff(offsets)
    in_set = np.zeros(len(shingles), bool)
    signatures = batch["signature"].flatten().to_numpy().reshape(batch.num_rows, -1)

    def filter_by_exact_jaccard(row: int, others: np.ndarray) -> np.ndarray:
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_set[row_shingles] = True
        is_shared = in_set[shingles[concat_ranges(offsets[others], sizes[others])]]
        in_set[row_shingles] = False
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[others] - intersection
        return others[
            hasher.threshold.denominator * intersection
            >= hasher.threshold.numerator * union
        ]

    initial_labels = batch["component"].to_numpy()
    labels = initial_labels.copy()
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), batch.num_rows]
    ):
        tile_labels = labels[start:stop]
        for row in range(start, stop - 1):
            if not len(others := row + np.flatnonzero(labels[row:stop] != labels[row])):
                continue
            candidates = others[
                hasher.similarity(signatures[row], signatures[others])
                >= hasher.lowest_estimate
            ]
            if len(candidates) and len(
                matches := filter_by_exact_jaccard(row, candidates)
            ):
                labels_to_merge = labels[np.append(matches, row)]
                tile_labels[np.isin(tile_labels, labels_to_merge, kind="sort")] = (
                    labels_to_merge.min()
                )
    is_changed = labels != initial_labels
    yield {"child": initial_labels[is_changed], "parent": labels[is_changed]}
