"""File I/O for CSV and JSON price histories and for watchlists.

The same file name can be delivered more than once, so the landing directory stores each file as ``<id>_<name>``,
with the name percent-encoded where needed. A file without an id prefix is identified by a hash of its path.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.functions import json_text
from bellwether.functions.expressions import all_not_null, evaluated_once, sql_text
from bellwether.functions.parsing import parse_bar_date, parse_bar_values, parse_count
from bellwether.sources.quotes import SERIES_KEY, explode_series, with_series
from bellwether.sources.tables import BAR_VALUE_FIELDS

# The fields of a CSV history line, in order. The id restarts in each file and is ignored.
CSV_FIELDS = (
    "id",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "stock_id",
    "observation_date",
)


def read_csv_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the ``.csv`` files into one typed row per line, skipping headers and blank lines.

    ``status`` is ``ok``, ``wrong_field_count``, ``bad_date`` or ``bad_field``. The format has no quoting,
    so the files are read as splittable text, which also preserves each raw line for quarantine.
    """
    lines = (
        _read_text_files(spark, input_dir, pathGlobFilter="*.csv", lineSep="\n")
        .selectExpr(
            "file_id",
            "file_name",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        .filter(f"line NOT IN ('', '{','.join(CSV_FIELDS)}')")
    )
    field_exprs = {
        column: f"get(fields, {position})" for position, column in enumerate(CSV_FIELDS)
    }
    parsed_df = evaluated_once(
        evaluated_once(lines, fields=F.split("line", ",")),
        stock_id=parse_count(field_exprs["stock_id"]),
        observation_date=parse_bar_date(field_exprs["observation_date"]),
        **parse_bar_values(
            {column: field_exprs[column] for column in BAR_VALUE_FIELDS}
        ),
    )
    status_expr = f"""CASE WHEN size(fields) != {len(CSV_FIELDS)} THEN 'wrong_field_count'
                      WHEN observation_date IS NULL THEN 'bad_date'
                      WHEN {all_not_null(["stock_id", *BAR_VALUE_FIELDS])} THEN 'ok'
                      ELSE 'bad_field' END"""
    return parsed_df.withColumn("status", F.expr(status_expr)).drop("fields")


def write_csv_history(bars: DataFrame, output_dir: str) -> None:
    """Write bars to a new directory in :func:`read_csv_history` format, each stock in a single file, newest first."""
    sorted_bars = bars.repartition("stock_id").sortWithinPartitions(
        "stock_id", F.desc("observation_date")
    )
    formatted_bars = sorted_bars.withColumn(
        "observation_date", F.expr("CAST(observation_date AS STRING) || ' 00:00:00'")
    )
    formatted_bars.select(*CSV_FIELDS).write.csv(output_dir, header=True)


def read_json_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each ``.json`` file's series, top-level or nested as in a quote document, into one row per key.

    ``status`` is ``ok``, ``bad_date``, or, for a file with no entries, ``malformed`` or ``no_date``.
    Unparseable values become null and do not affect the status.
    """
    files = _read_text_files(spark, input_dir, pathGlobFilter="*.json", wholetext=True)
    parsed_df = evaluated_once(
        with_series(files, "value"),
        top=json_text.parse_object("value", "map<string,string>"),
    )
    is_nested = F.map_contains_key("top", SERIES_KEY)
    series_df = evaluated_once(
        parsed_df, days=F.when(is_nested, F.col("series")).otherwise(F.col("top"))
    )
    status_expr = """CASE WHEN malformed THEN 'malformed'
                     WHEN entry_key IS NULL THEN 'no_date'
                     WHEN observation_date IS NULL THEN 'bad_date'
                     ELSE 'ok' END"""
    entries = explode_series(
        series_df.selectExpr("file_id", "file_name", "days AS series", "malformed")
    )
    return entries.withColumn("status", F.expr(status_expr)).drop("malformed")


def read_watchlists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``list_id`` and ``marketsymbol`` for each non-blank line of the watchlist files."""
    return _with_symbol(
        _read_text_files(spark, input_dir, lineSep="\n").selectExpr(
            "file_id AS list_id", "value"
        )
    )


def split_watchlists(symbol_lists: DataFrame) -> DataFrame:
    """Parse a table of file contents like :func:`read_watchlists`, adding each symbol's 1-based ``line_number``."""
    lines = symbol_lists.selectExpr(
        "list_id", r"posexplode(split(file_text, '\n')) AS (position, value)"
    )
    return _with_symbol(
        lines.selectExpr("list_id", "position + 1 AS line_number", "value")
    )


def _with_symbol(lines: DataFrame) -> DataFrame:
    trimmed_symbol = F.expr(f"trim(TRAILING {sql_text(string.whitespace)} FROM value)")
    return (
        lines.withColumn("marketsymbol", trimmed_symbol)
        .filter("marketsymbol != ''")
        .drop("value")
    )


def _read_text_files(
    spark: SparkSession, input_dir: str, **options: str | bool
) -> DataFrame:
    def url_decode(expr: str) -> str:
        return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"

    # Spark reports the file name as part of a URI, which adds a second layer of encoding.
    name_column = "_metadata.file_name"
    id_pattern = "'^(-?[0-9]+)_'"
    return spark.read.text(input_dir, **options).selectExpr(
        f"coalesce(try_cast(regexp_extract({name_column}, {id_pattern}) AS BIGINT), xxhash64(_metadata.file_path)) AS file_id",
        f"regexp_replace({url_decode(url_decode(name_column))}, {id_pattern}, '') AS file_name",
        "value",
    )
