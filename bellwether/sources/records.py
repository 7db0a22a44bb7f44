"""Parsing of raw, untyped bar records from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bellwether.functions.expressions import all_not_null, evaluated_once
from bellwether.functions.parsing import parse_bar_date, parse_bar_values
from bellwether.runtime import repartition_for_parsing
from bellwether.sources.tables import BAR_VALUE_FIELDS

# Salt expressions for joins on records. Duplicates share a record_id, so the input partition id distinguishes them.
DELIVERY_SALT_EXPRS = ("record_id", "spark_partition_id()")

_MIN_TASK_BYTES = 2**20


def parse_records(records: DataFrame) -> DataFrame:
    """Parse batch or streaming records into typed columns. ``status`` is ``ok``, ``bad_date`` or ``bad_field``."""
    text_columns = {column: f"{column}_text" for column in BAR_VALUE_FIELDS}
    raw_df = repartition_for_parsing(records, _MIN_TASK_BYTES).withColumnsRenamed(
        {"observation_date": "date_text", **text_columns}
    )
    return evaluated_once(
        raw_df,
        observation_date=parse_bar_date("date_text"),
        **parse_bar_values(text_columns),
    ).selectExpr(
        "record_id",
        "received_at",
        "marketsymbol",
        f"""CASE WHEN observation_date IS NULL THEN 'bad_date'
                 WHEN {all_not_null(BAR_VALUE_FIELDS)} THEN 'ok'
                 ELSE 'bad_field' END AS status""",
        "observation_date",
        *BAR_VALUE_FIELDS,
    )
