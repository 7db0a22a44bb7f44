"""Run streaming queries over the available input files with exactly-once semantics.

Late data is never dropped, so there is no watermark to expire state. Per-day state is therefore kept in tables,
where old month partitions add no processing cost, rather than in the state store.

Each micro-batch writes under its own label and reads earlier results with ``read_before``. If it is retried
after a failure, it starts from the same state and supersedes the failed attempt's writes. Checkpoints are
stored alongside the tables, under ``_streams``, and must be kept or deleted together with them. Batch ids
restart with a new checkpoint, so each label also includes the query id that Spark stores in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from bellwether.sources.tables import Table
from bellwether.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession, table: Table, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the table's declared schema."""
    # By default Spark skips files over a week older than the newest one, which could drop late-arriving files.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(table.schema).options(**options).parquet(source_dir)


def process_available(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Warehouse, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Pass each unprocessed micro-batch to ``batch_handler``, then stop the query."""
    query_id_future: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            warehouse.labelled(f"{stream_name}-{query_id_future.result()}-{batch_id}"),
            batch_df,
        )

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    query = writer.start(
        checkpointLocation=f"{warehouse.output_dir}/_streams/{stream_name}"
    )
    query_id_future.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
