"""Helpers for running vectorised Python functions on size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, Any]
BatchFunction = Callable[[pa.RecordBatch], Iterable[Columns]]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to ``BATCH_BYTES`` plus one row and return ``df`` unchanged.

    Intermediate arrays are about 30 times the size of the input text, so Spark's default would use gigabytes per
    core. Spark reads the setting at execution time, so the previous value is not restored.
    """
    spark = df.sparkSession
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each Arrow batch.

    ``func`` yields zero or more mappings from column name to Arrow array, NumPy array or list.
    """
    return _map_in_arrow(df, iter, func, schema)


def map_groups(
    df: DataFrame, key: str, func: BatchFunction, schema: str, order: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`map_batches`, but keep all rows with the same non-null ``key`` contiguous in one batch.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must limit the group size. If
    the output depends on which groups share a batch, pass an ``order`` without ties to make retries deterministic.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, *order)
    return _map_in_arrow(
        sorted_df, lambda batches: _rebatch_by_key(batches, key), func, schema
    )


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: BatchFunction, schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batch for batch in batches if batch.num_rows):
            for columns in func(batch):
                yield pa.record_batch(
                    [
                        pa.array(columns[field.name], field.type)
                        for field in arrow_schema
                    ],
                    schema=arrow_schema,
                )

    return limit_arrow_batch_size(df).mapInArrow(process_batches, schema)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        if last_group_start := pc.index(batch[key], batch[key][-1]).as_py():
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
