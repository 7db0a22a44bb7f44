"""Jobs that bulk-load the bar history from records, quote documents and files, and export it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bellwether.operators import ingest
from bellwether.operators.bars import STOCK_SERIES, daily_bars
from bellwether.plans.common import (
    REJECTED_ENTRIES,
    REJECTED_RECORDS,
    append_bars,
    get_rejected_rows,
    quarantine,
    quarantine_records,
)
from bellwether.runtime import (
    cached,
    checkpoint_rows,
    run_concurrently,
    new_scratch_dir,
)
from bellwether.sources import files
from bellwether.sources.months import get_date_range
from bellwether.sources.quotes import quote_entries
from bellwether.sources.records import DELIVERY_SALT_EXPRS, parse_records
from bellwether.sources.tables import (
    BAR_RECORDS,
    BAR_VALUE_FIELDS,
    OBSERVATIONS,
    QUOTE_DOCUMENTS,
    STOCKS,
    Table,
)
from bellwether.sources.warehouse import Warehouse, read_table

_FILE_FIELDS = {"file_id": "bigint", "file_name": "string"}
_IMPORTED_FIELDS = {
    **_FILE_FIELDS,
    "observation_date": "date",
    "day_number": "int",
    **BAR_VALUE_FIELDS,
}

IMPORTED_HISTORY = Table("imported_history", _IMPORTED_FIELDS)
IMPORTED_HISTORY_PREVIEW = Table("imported_history_preview", _IMPORTED_FIELDS)
REJECTED_FILE_ENTRIES = Table(
    "rejected_file_entries",
    {**_FILE_FIELDS, "entry_key": "string", "reason": "string"},
    key=(*_FILE_FIELDS, "entry_key"),
)
REJECTED_FILE_LINES = Table(
    "rejected_file_lines",
    {**_FILE_FIELDS, "line": "string", "reason": "string"},
    key=(*_FILE_FIELDS, "line"),
)

PREVIEW_ROWS = 5


def append_bar_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the bars from the feed's records that are missing from the history, and return them.

    Identical records are deduplicated. Invalid, unmatched and conflicting records are quarantined.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    with cached(parse_records(warehouse.read(BAR_RECORDS))) as records:
        valid = records.filter("status = 'ok'")
        classified = checkpoint_rows(
            ingest.screen_by_symbol(valid, *_read_stocks_and_history(warehouse, valid))
        )
        rejected = ingest.rejected_inputs(
            records, classified, ingest.SYMBOL_DAY, DELIVERY_SALT_EXPRS
        )
        appended, _ = run_concurrently(
            spark,
            lambda: append_bars(
                warehouse, STOCK_SERIES, classified.filter("status = 'appended'")
            ),
            lambda: quarantine(warehouse, REJECTED_RECORDS, rejected),
        )
    return appended


def upsert_bar_corrections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's latest version of every bar into the history, and return the inserts and updates.

    A corrected bar keeps its id, and its month partition is rewritten to avoid merge-on-read. After a partial
    failure, a rerun applies the remaining changes.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    with cached(parse_records(warehouse.read(BAR_RECORDS))) as records:
        valid = records.filter("status = 'ok'")
        stocks, observations = _read_stocks_and_history(warehouse, valid)
        changes = checkpoint_rows(
            ingest.corrections(ingest.latest_records(valid), stocks, observations)
        )
        run_concurrently(
            spark,
            lambda: append_bars(
                warehouse, STOCK_SERIES, changes.filter("action = 'insert'")
            ),
            lambda: quarantine_records(warehouse, records, stocks),
        )
    warehouse.upsert(
        OBSERVATIONS,
        changes.filter("action = 'update'").withColumnRenamed("stored_id", "id"),
    )
    warehouse.consolidate(OBSERVATIONS)
    return changes


def backfill_from_quote_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill every bar that is in the quote documents but missing from the history.

    Returns the backfilled bars, each with the id of the latest document that contains it.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    with cached(quote_entries(warehouse.read(QUOTE_DOCUMENTS))) as entries:
        valid = entries.filter("status = 'ok'")
        missing_bars = checkpoint_rows(
            ingest.missing_bars(
                ingest.latest_quotes(valid), *_read_stocks_and_history(warehouse, valid)
            )
        )
        run_concurrently(
            spark,
            lambda: append_bars(warehouse, STOCK_SERIES, missing_bars),
            lambda: quarantine(warehouse, REJECTED_ENTRIES, get_rejected_rows(entries)),
        )
    return missing_bars.select(*STOCK_SERIES.day_key, "document_id", *BAR_VALUE_FIELDS)


def load_csv_history(
    spark: SparkSession, input_dir: str, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV price files, appending the bars that are missing from the history.

    Returns each stock and date found with its ``status``: ``unknown_stock``, ``stored``, ``conflict`` or
    ``appended``. Bar values are null unless appended. Rejected lines accumulate in the quarantine table across loads.
    """
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    with cached(files.read_csv_history(spark, files_dir)) as lines:
        valid = lines.filter("status = 'ok'")
        classified = checkpoint_rows(
            ingest.screen_by_stock_id(
                valid, *_read_stocks_and_history(warehouse, valid)
            )
        )
        rejected = ingest.rejected_inputs(
            lines, classified, STOCK_SERIES.day_key, ["file_id", "line"]
        )
        run_concurrently(
            spark,
            lambda: append_bars(
                warehouse, STOCK_SERIES, classified.filter("status = 'appended'")
            ),
            lambda: quarantine(warehouse, REJECTED_FILE_LINES, rejected),
        )
    value_exprs = (
        f"if(status = 'appended', {column}, NULL) AS {column}"
        for column in BAR_VALUE_FIELDS
    )
    return classified.selectExpr(
        *STOCK_SERIES.day_key, "status", "copies AS line_count", *value_exprs
    )


def export_csv_history(
    spark: SparkSession, input_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Export the daily bars to a new directory of CSV price files, and return a per-stock summary.

    The summary is read back from the files. ``loadable_lines`` counts the lines that a load would accept.
    """
    files_dir = files_dir or new_scratch_dir(spark)
    files.write_csv_history(
        daily_bars(read_table(spark, input_dir, OBSERVATIONS)), files_dir
    )
    return (
        files.read_csv_history(spark, files_dir)
        .groupBy(
            F.expr(
                f"CAST(split_part(line, ',', {files.CSV_FIELDS.index('stock_id') + 1}) AS BIGINT) AS stock_id"
            )
        )
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(status = 'ok') AS loadable_lines"),
            F.expr("min(observation_date) AS first_date"),
            F.expr("max(observation_date) AS last_date"),
        )
    )


def import_json_history(
    spark: SparkSession, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a directory of date-keyed JSON files as one typed row per file and day, written in date order.

    The first rows are also written as a preview. Malformed files and keys that are not dates are quarantined.
    """
    warehouse = Warehouse.create(spark, output_dir)
    day_number = F.row_number().over(
        Window.partitionBy("file_id").orderBy("observation_date")
    )
    with cached(files.read_json_history(spark, files_dir)) as entries:
        numbered = entries.filter("status = 'ok'").withColumn("day_number", day_number)
        history = numbered.orderBy("observation_date", "file_id")
        imported, *_ = run_concurrently(
            spark,
            lambda: warehouse.replace(IMPORTED_HISTORY, history),
            lambda: warehouse.replace(
                IMPORTED_HISTORY_PREVIEW, history.limit(PREVIEW_ROWS)
            ),
            lambda: quarantine(
                warehouse, REJECTED_FILE_ENTRIES, get_rejected_rows(entries)
            ),
        )
    return imported


def _read_stocks_and_history(
    warehouse: Warehouse, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read the stock table and the history's month partitions that overlap the incoming bars' date range."""
    return warehouse.read(STOCKS), warehouse.read(
        OBSERVATIONS, get_date_range(incoming)
    )
