"""Schema migration for legacy backup rows, each a JSON object in the schema version it was saved with."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwether.functions import json_text
from bellwether.functions.expressions import evaluated_once, sql_text
from bellwether.functions.parsing import parse_bar_date
from bellwether.sources.tables import (
    INDEX_MEMBERS,
    INDEX_OBSERVATIONS,
    MARKET_INDEXES,
    OBSERVATIONS,
    STOCKS,
    Table,
)

CURRENT_LAYOUT = 13

# Market caps used to be stored with cents and are now integers.
_TRUNCATED_COLUMNS = ("market_cap", "high_market_cap", "low_market_cap")


class ColumnMapping(NamedTuple):
    """A column's source in schema versions ``first`` to ``last``: another ``field``, a ``default``, or null."""

    column: str
    first: int
    last: int
    field: str | None = None
    default: str | None = None


@dataclass(frozen=True)
class LegacyModel:
    """A legacy record type. Columns with no mapping for a schema version are read from the field of the same name."""

    table: Table
    origins: tuple[ColumnMapping, ...] = ()


LEGACY_MODELS = {
    "stock": LegacyModel(
        STOCKS,
        (
            ColumnMapping("shares_outstanding", 1, 1, default="0"),
            ColumnMapping("market_cap", 1, 1, default="0"),
            ColumnMapping("market_cap", 2, 2, field="current_mktcap"),
            ColumnMapping("prior_close_price", 1, 2, field="prior_price"),
            ColumnMapping("high_price", 1, 2, default="0"),
            ColumnMapping("low_price", 1, 2, default="0"),
            ColumnMapping("market", 1, 3, default=""),
            ColumnMapping("marketsymbol", 1, 3, default=""),
            ColumnMapping("high_market_cap", 1, 9),
            ColumnMapping("low_market_cap", 1, 9),
        ),
    ),
    "index": LegacyModel(
        MARKET_INDEXES,
        (
            ColumnMapping("index_name", 1, CURRENT_LAYOUT, field="name"),
            ColumnMapping("prior_close_value", 1, 2, field="prior_value"),
            ColumnMapping("high_value_52_weeks", 1, 8),
            ColumnMapping("low_value_52_weeks", 1, 8),
            ColumnMapping("high_value_52_weeks", 9, 12, field="high_price_52_weeks"),
            ColumnMapping("low_value_52_weeks", 9, 12, field="low_price_52_weeks"),
        ),
    ),
    "observation": LegacyModel(
        OBSERVATIONS, (ColumnMapping("stock_id", 1, 6, field="stock_id_id"),)
    ),
    "member": LegacyModel(
        INDEX_MEMBERS,
        (
            ColumnMapping("stock_id", 1, 5, field="stock_id_id"),
            ColumnMapping("index_id", 1, 5, field="index_id_id"),
        ),
    ),
    "index_observation": LegacyModel(INDEX_OBSERVATIONS),
}


def upgrade_legacy_rows(legacy_rows: DataFrame, model_name: str) -> DataFrame:
    """Migrate one model's legacy rows to the current schema, keeping ``row_id``, ``model_name`` and ``layout``.

    ``status`` is ``ok``, ``unknown_layout`` or ``malformed``. Fields that are missing or cannot be cast
    become null.
    """
    model = LEGACY_MODELS[model_name]
    columns = model.table.columns
    payload_fields = dict.fromkeys(
        [*columns, *(mapping.field for mapping in model.origins if mapping.field)]
    )
    parsed_payload = json_text.parse_object(
        "payload",
        f"struct<{', '.join(f'{field}: string' for field in payload_fields)}>",
    )
    mapped_df = evaluated_once(
        legacy_rows.filter(F.col("model_name") == model_name), saved=parsed_payload
    ).selectExpr(
        "row_id",
        "model_name",
        "layout",
        f"""CASE WHEN layout NOT BETWEEN 1 AND {CURRENT_LAYOUT} THEN 'unknown_layout'
                 WHEN saved IS NULL THEN 'malformed'
                 ELSE 'ok' END AS status""",
        *(
            f"{_build_column_mapping_sql(model, column)} AS {column}"
            for column in columns
        ),
    )
    return mapped_df.withColumns(
        {column: _cast_column(column, model.table.fields[column]) for column in columns}
    )


def _build_column_mapping_sql(model: LegacyModel, column: str) -> str:
    expr = f"saved.{column}"
    for mapping in model.origins:
        if mapping.column == column:
            default_expr = (
                "NULL" if mapping.default is None else sql_text(mapping.default)
            )
            source_expr = f"saved.{mapping.field}" if mapping.field else default_expr
            expr = f"if(layout BETWEEN {mapping.first} AND {mapping.last}, {source_expr}, {expr})"
    return expr


def _cast_column(column: str, data_type: str) -> Column:
    if data_type == "date":
        return parse_bar_date(column, time_pattern="[ T][0-9]{2}:.*")
    if column in _TRUNCATED_COLUMNS:
        return F.expr(f"try_cast(try_cast({column} AS DECIMAL(38,18)) AS BIGINT)")
    return F.expr(f"try_cast({column} AS {data_type})")
