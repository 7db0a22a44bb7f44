"""Find stocks with correlated returns, using locality-sensitive hashing (LSH) to avoid an all-pairs comparison.

Each return vector is reduced to a 128-byte sketch of sign bits from random hyperplane projections (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). The expected fraction of differing bits between
two sketches is the angle between their vectors divided by pi. Stocks that match on every bit of a *band* share a
bucket, where their full sketches are compared by Hamming distance. Only close pairs are joined back to their vectors
to compute the exact cosine similarity. There are no false positives, and the false negative rate for a pair exactly
at the threshold is about 1 in 500.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.batches import Columns, map_groups
from bellwether.functions.expressions import evaluated_once
from bellwether.models.vectors import as_matrix, dot, build_unit_vectors
from bellwether.operators.copies import find_pairs_with_dedup
from bellwether.operators.memberships import SERIES_FAN_OUT
from bellwether.operators.skew import salted_join
from bellwether.runtime import checkpoint_rows

SKETCH_BITS = 1024
TARGET_MISS_RATE = 0.002
TARGET_BUCKET_SIZE = 256
MIN_BUCKETS_PER_BAND = 16
BLOCK_SIZE = 2048


def find_correlated_pairs(
    observations: DataFrame,
    min_similarity: float,
    typical_bucket: int = TARGET_BUCKET_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find stock pairs, lower id first, whose return vectors have cosine similarity of at least ``min_similarity``."""
    if not 0 < min_similarity < 1:
        raise ValueError("The similarity must lie between 0 and 1.")
    vectors = checkpoint_rows(build_unit_vectors(observations).drop("return_count"))

    def find_similar_pairs(ids: DataFrame) -> DataFrame:
        distinct_vectors = vectors.join(ids.toDF("stock_id"), "stock_id", "left_semi")
        num_bands, band_bits, max_distance = _choose_lsh_params(
            ids.count() / typical_bucket, min_similarity
        )
        candidates = checkpoint_rows(
            _find_candidate_pairs(
                _assign_lsh_buckets(distinct_vectors, num_bands, band_bits),
                max_distance,
                block_size,
            )
        )
        return _with_similarity(candidates, vectors).filter(
            f"similarity >= {min_similarity}D"
        )

    def find_hash_collisions(hash_matches: DataFrame) -> DataFrame:
        candidates = hash_matches.join(vectors.toDF("id", "copied"), "id")
        originals = vectors.toDF("original", "vector")
        pairs = salted_join(
            candidates, originals, ["original"], salt_by=["id"], sized_by=hash_matches
        )
        return pairs.filter("copied != vector").select("id")

    fingerprints = vectors.selectExpr(
        "stock_id AS id", "xxhash64(vector) AS fingerprint", "1D AS similarity"
    )
    return find_pairs_with_dedup(
        fingerprints, find_similar_pairs, find_hash_collisions
    ).toDF("stock_id", "other_stock_id", "similarity")


def _choose_lsh_params(
    buckets_per_band: float, min_similarity: float
) -> tuple[int, int, float]:
    """Return the number of bands, the bits per band, and the maximum Hamming distance for a candidate pair.

    As the number of stocks grows, bands get more bits to keep buckets small, and more bands are used to maintain recall.
    """
    mismatch_prob = math.acos(min_similarity) / math.pi
    band_bits = math.ceil(math.log2(max(buckets_per_band, MIN_BUCKETS_PER_BAND)))
    num_bands = math.ceil(
        math.log(TARGET_MISS_RATE) / math.log1p(-((1 - mismatch_prob) ** band_bits))
    )
    distance_stddev = math.sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
    return num_bands, band_bits, SKETCH_BITS * mismatch_prob + 3.5 * distance_stddev


def _with_similarity(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    pairs = candidates
    for join_key, salt_key in (("id", "other_id"), ("other_id", "id")):
        lookup = vectors.toDF(join_key, f"{join_key}_vector")
        pairs = salted_join(
            pairs,
            lookup,
            [join_key],
            salt_by=[salt_key],
            fan_out=SERIES_FAN_OUT,
            sized_by=candidates,
        )
    return evaluated_once(pairs, similarity=dot("id_vector", "other_id_vector")).select(
        "id", "other_id", "similarity"
    )


def _assign_lsh_buckets(
    vectors: DataFrame, num_bands: int, band_bits: int
) -> DataFrame:
    """Return one row per stock and band, with the stock's sketch and a ``bucket`` key that also encodes the band."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_bit_indices = (
            np.random.default_rng(1)
            .random((num_bands, SKETCH_BITS))
            .argsort(axis=1)[:, :band_bits]
        )
        for batch in batches:
            returns = as_matrix(batch["vector"])
            bits = (
                returns
                @ np.random.default_rng(0).normal(size=(returns.shape[1], SKETCH_BITS))
                > 0
            )
            buckets = np.broadcast_to(np.arange(num_bands), (len(bits), num_bands))
            for bit_indices in band_bit_indices.T:
                buckets = buckets * 2 + bits[:, bit_indices]
            sketches = [row.tobytes() for row in np.packbits(bits, axis=1)]
            yield pa.record_batch(
                {
                    "stock_id": batch["stock_id"],
                    "sketch": sketches,
                    "buckets": list(buckets),
                }
            )

    stock_sketches = checkpoint_rows(
        vectors.mapInArrow(
            compute_sketches, "stock_id bigint, sketch binary, buckets array<bigint>"
        )
    )
    return stock_sketches.selectExpr("stock_id", "sketch", "explode(buckets) AS bucket")


def _find_candidate_pairs(
    buckets: DataFrame, max_distance: float, block_size: int
) -> DataFrame:
    """Return the distinct pairs that share a bucket and whose sketches are within Hamming distance ``max_distance``.

    To limit skew, oversized buckets are split into blocks, and each pair of blocks is compared in a separate group.
    """

    def compare_sketches(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, groups, in_low_block, in_high_block = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("stock_id", "group", "in_low", "in_high")
        )
        sketch_words = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint64
        ).reshape(len(ids), -1)
        for rows in np.split(
            np.arange(len(ids)), np.flatnonzero(groups[1:] != groups[:-1]) + 1
        ):
            left = rows[in_low_block[rows]]
            right = rows[in_high_block[rows]]
            distances = np.zeros((len(left), len(right)), np.uint16)
            for word in sketch_words.T:
                distances += np.bitwise_count(word[left, None] ^ word[right])
            # When a block is compared with itself, keep only the upper triangle to avoid duplicate pairs.
            left_matches, right_matches = np.nonzero(
                (distances <= max_distance)
                & ~(in_high_block[left, None] & (left[:, None] >= right))
            )
            left_ids = ids[left[left_matches]]
            right_ids = ids[right[right_matches]]
            yield {
                "id": np.minimum(left_ids, right_ids),
                "other_id": np.maximum(left_ids, right_ids),
            }

    bucket_sizes = (
        buckets.groupBy("bucket").agg(F.expr("count(*) AS size")).filter("size > 1")
    )
    block_counts = bucket_sizes.selectExpr(
        "bucket", f"ceil(size / {block_size}) AS blocks"
    )
    grouped = (
        salted_join(buckets, block_counts, ["bucket"], salt_by=["stock_id"])
        .selectExpr(
            "*",
            "pmod(hash(stock_id), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS partner",
        )
        .withColumn(
            "group",
            F.expr("xxhash64(bucket, least(block, partner), greatest(block, partner))"),
        )
        .selectExpr(
            "group",
            "stock_id",
            "sketch",
            "block <= partner AS in_low",
            "block >= partner AS in_high",
        )
    )
    return map_groups(
        grouped, "group", compare_sketches, "id bigint, other_id bigint"
    ).distinct()
