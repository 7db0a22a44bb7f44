"""Declared schemas of the five stored tables and of the raw inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PRICE_TYPE = "decimal(18,4)"
INDEX_LEVEL_TYPE = "decimal(20,2)"

BAR_VALUE_FIELDS = {
    "volume": "bigint",
    "open_price": PRICE_TYPE,
    "high_price": PRICE_TYPE,
    "low_price": PRICE_TYPE,
    "close_price": PRICE_TYPE,
}


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, primary key and storage layout."""

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...] = ()
    supplied: bool = False
    """Whether the table is initialized from a user-supplied ``<name>.parquet``. Other tables start empty."""
    bookkeeping: tuple[str, ...] = ()
    """Internal metadata columns maintained by jobs; read as null when missing from the data."""
    monthly_by: str | None = None
    """The date column used to partition writes by month."""
    file_format: str = "parquet"
    folded_writes: tuple[str, ...] = ("upsert",)
    """The write kinds that are periodically compacted. A compacted write can no longer be superseded."""

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.fields.items()
        )

    @property
    def columns(self) -> list[str]:
        """The business columns, excluding internal metadata columns."""
        return [column for column in self.fields if column not in self.bookkeeping]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        missing_columns = set(self.bookkeeping) - set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({'NULL' if column in missing_columns else column} AS {data_type}) AS {column}"
                for column, data_type in self.fields.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(1).selectExpr(*(f"NULL AS {column}" for column in self.fields))
        ).limit(0)


STOCKS = Table(
    "stocks",
    {
        "id": "bigint",
        "market": "string",
        "symbol": "string",
        "marketsymbol": "string",
        "company": "string",
        "shares_outstanding": "bigint",
        "current_price": PRICE_TYPE,
        "prior_close_price": PRICE_TYPE,
        "change_price": PRICE_TYPE,
        "high_price": PRICE_TYPE,
        "low_price": PRICE_TYPE,
        "high_price_52_weeks": PRICE_TYPE,
        "low_price_52_weeks": PRICE_TYPE,
        "market_cap": "bigint",
        "high_market_cap": "bigint",
        "low_market_cap": "bigint",
        "logo": "string",
        "inactive": "boolean",
        "refreshed_on": "date",
    },
    key=("id",),
    supplied=True,
    bookkeeping=("refreshed_on",),
)

OBSERVATIONS = Table(
    "observations",
    {
        "id": "bigint",
        "stock_id": "bigint",
        "observation_date": "date",
        **BAR_VALUE_FIELDS,
        "streamed_record_id": "bigint",
    },
    key=("id",),
    supplied=True,
    bookkeeping=("streamed_record_id",),
    monthly_by="observation_date",
)

MARKET_INDEXES = Table(
    "market_indexes",
    {
        "id": "bigint",
        "index_name": "string",
        "short_name": "string",
        "current_value": INDEX_LEVEL_TYPE,
        "prior_close_value": INDEX_LEVEL_TYPE,
        "change_value": INDEX_LEVEL_TYPE,
        "high_value": INDEX_LEVEL_TYPE,
        "low_value": INDEX_LEVEL_TYPE,
        "high_value_52_weeks": INDEX_LEVEL_TYPE,
        "low_value_52_weeks": INDEX_LEVEL_TYPE,
        "inactive": "boolean",
        "refreshed_on": "date",
    },
    key=("id",),
    supplied=True,
    bookkeeping=("refreshed_on",),
)

INDEX_MEMBERS = Table(
    "index_members",
    {"id": "bigint", "index_id": "bigint", "stock_id": "bigint"},
    key=("id",),
    supplied=True,
)

INDEX_MEMBER_PERIODS = Table(
    "index_member_periods",
    {**INDEX_MEMBERS.fields, "valid_from": "date", "valid_to": "date"},
    key=("id",),
    supplied=True,
)

INDEX_BAR_FIELDS = {
    "index_id": "bigint",
    "observation_date": "date",
    "open_value": INDEX_LEVEL_TYPE,
    "high_value": INDEX_LEVEL_TYPE,
    "low_value": INDEX_LEVEL_TYPE,
    "close_value": INDEX_LEVEL_TYPE,
}

INDEX_OBSERVATIONS = Table(
    "index_observations",
    {"id": "bigint", **INDEX_BAR_FIELDS},
    key=("id",),
    supplied=True,
    monthly_by="observation_date",
)

# Index bars derived from the stock history using current memberships, as opposed to the published ones above.
REPLAYED_INDEX_BARS = Table(
    "replayed_index_bars",
    INDEX_BAR_FIELDS,
    key=("index_id", "observation_date"),
    monthly_by="observation_date",
)

STORED_TABLES = (
    STOCKS,
    OBSERVATIONS,
    MARKET_INDEXES,
    INDEX_MEMBERS,
    INDEX_OBSERVATIONS,
)

QUOTE_DOCUMENTS = Table(
    "quote_documents",
    {
        "document_id": "bigint",
        "marketsymbol": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    supplied=True,
)

QUOTE_PAGES = Table(
    "quote_pages",
    {
        "page_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    supplied=True,
)

BAR_RECORDS = Table(
    "bar_records",
    {
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
        "marketsymbol": "string",
        "observation_date": "string",
        **dict.fromkeys(BAR_VALUE_FIELDS, "string"),
    },
    supplied=True,
)

HISTORY_FILES = Table(
    "history_files",
    {"file_id": "bigint", "file_name": "string", "file_text": "string"},
    supplied=True,
)

SYMBOL_LISTS = Table(
    "symbol_lists",
    {"list_id": "bigint", "file_name": "string", "file_text": "string"},
    supplied=True,
)

LEGACY_ROWS = Table(
    "legacy_rows",
    {"row_id": "bigint", "model_name": "string", "layout": "int", "payload": "string"},
    supplied=True,
)

RAW_INPUTS = (
    QUOTE_DOCUMENTS,
    QUOTE_PAGES,
    BAR_RECORDS,
    HISTORY_FILES,
    SYMBOL_LISTS,
    LEGACY_ROWS,
)

SUPPLIED_TABLES = (*STORED_TABLES, INDEX_MEMBER_PERIODS, *RAW_INPUTS)
