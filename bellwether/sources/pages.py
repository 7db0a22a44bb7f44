"""Scrapers that extract values from previously fetched quote pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.functions import html_text
from bellwether.functions.parsing import parse_count, parse_price, trim_white_space
from bellwether.runtime import repartition_for_parsing

# Locators for each value in the page templates.
SHARES_LABEL = "Shares Out.:"
PRICE_CLASS = "quote-price"
CHANGE_CLASS = "quote-change"
DETAIL_TABLE_ID = "detailedquote"
SHARES_TOKEN_POSITION = 22


def scrape_shares(pages: DataFrame) -> DataFrame:
    """Extract the share count from the cell after its label, returning one row per page.

    ``status`` is ``ok`` or the reason the count is missing: ``no_label``, ``no_value`` or ``bad_number``.
    """
    return (
        html_text.extract_texts(
            repartition_for_parsing(pages),
            cells=html_text.cell_after_label(SHARES_LABEL),
        )
        .withColumn("digits", trim_white_space("replace(get(cells, 1), ',')"))
        .withColumn("shares_outstanding", parse_count("digits"))
        .selectExpr(
            "page_id",
            "symbol",
            "fetched_at",
            """CASE WHEN size(cells) = 0 THEN 'no_label'
                    WHEN size(cells) = 1 THEN 'no_value'
                    WHEN shares_outstanding IS NULL THEN 'bad_number'
                    ELSE 'ok' END AS status""",
            "shares_outstanding",
        )
    )


def scrape_table_token(
    pages: DataFrame,
    table_id: str = DETAIL_TABLE_ID,
    position: int = SHARES_TOKEN_POSITION,
) -> DataFrame:
    """Extract the space-delimited token at ``position`` from the detail table of each page that has one.

    Mobile pages show the share count at a fixed position. Non-alphanumeric characters are stripped from the token.
    """
    raw_token = F.get(F.split(trim_white_space("detail[0]"), " "), position)
    return (
        html_text.extract_texts(
            repartition_for_parsing(pages),
            detail=html_text.element_with_id("table", table_id),
        )
        .filter("size(detail) > 0")
        .select(
            "page_id",
            "symbol",
            F.regexp_replace(raw_token, r"[^\p{L}\p{N}]", "").alias("token"),
        )
        .withColumn("shares_outstanding", parse_count("token"))
    )


def scrape_price_change(pages: DataFrame) -> DataFrame:
    """Extract each page's displayed price, as text and as a number, and its price change as raw text."""
    extracted_df = html_text.extract_texts(
        repartition_for_parsing(pages),
        price_div=html_text.element_with_class("div", PRICE_CLASS),
        change_div=html_text.element_with_class("div", CHANGE_CLASS),
    )
    return extracted_df.withColumn(
        "price_text", trim_white_space("replace(get(price_div, 0), '$')")
    ).select(
        "page_id",
        "symbol",
        "fetched_at",
        "price_text",
        parse_price("replace(price_text, ',')").alias("price"),
        F.get("change_div", 0).alias("change_text"),
    )
