"""Exponential moving averages (EMA) and the relative strength index (RSI).

Both are recursive, so a window frame cannot express them. Spark collects each stock's closes into an array,
at most one per trading day, and NumPy iterates over time, vectorized across a batch of stocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.operators.bars import filter_positive_closes
from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

EMA_SPANS = (12, 26)
RSI_SPAN = 14


def compute_smoothed_indicators(observations: DataFrame) -> DataFrame:
    """Compute ``ema_12``, ``ema_26`` and Wilder's ``rsi_14`` for every bar with a positive close."""
    series = (
        filter_positive_closes(observations)
        .repartition("stock_id")
        .groupBy("stock_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(observation_date, CAST(close_price AS DOUBLE) AS close))) AS bars"
            )
        )
        .selectExpr(
            "stock_id", "bars.observation_date AS dates", "bars.close AS closes"
        )
    )
    indicators = [*(f"ema_{span}" for span in EMA_SPANS), f"rsi_{RSI_SPAN}"]
    schema = ", ".join(
        [
            "stock_id bigint",
            "observation_date date",
            *(f"{name} double" for name in indicators),
        ]
    )
    return series.mapInArrow(_smooth_batches, schema)


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["closes"].value_lengths().to_numpy().astype(np.int64)
        offsets = lengths.cumsum() - lengths
        closes = batch["closes"].flatten().to_numpy()
        yield pa.record_batch(
            {
                "stock_id": np.repeat(batch["stock_id"].to_numpy(), lengths),
                "observation_date": batch["dates"].flatten(),
                **{
                    f"ema_{span}": _smooth(closes, offsets, lengths, 2 / (span + 1))
                    for span in EMA_SPANS
                },
                f"rsi_{RSI_SPAN}": _compute_rsi(closes, offsets, lengths),
            }
        )


def _smooth(
    values: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    alpha: float,
    seed_length: int = 1,
) -> np.ndarray:
    """Exponentially smooth each series in ``values``, seeded with the mean of its first ``seed_length`` values."""
    smoothed = np.zeros_like(values)
    seed_offsets = offsets[lengths >= seed_length]
    smoothed[seed_offsets + seed_length - 1] = values[
        seed_offsets[:, None] + np.arange(seed_length)
    ].mean(axis=1)
    for step in range(seed_length, lengths.max(initial=0)):
        indices = offsets[lengths > step] + step
        smoothed[indices] = (
            smoothed[indices - 1] + (values[indices] - smoothed[indices - 1]) * alpha
        )
    return smoothed


def _compute_rsi(
    closes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    deltas = closes - np.roll(closes, 1)
    avg_gain, avg_loss = (
        _smooth(np.maximum(signed, 0), offsets + 1, lengths - 1, 1 / RSI_SPAN, RSI_SPAN)
        for signed in (deltas, -deltas)
    )
    is_undefined = avg_gain + avg_loss == 0
    return pa.array(
        100 * avg_gain / np.where(is_undefined, 1, avg_gain + avg_loss),
        mask=is_undefined,
    )
