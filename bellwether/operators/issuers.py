"""Entity resolution that groups relistings, share classes and cross-listings by issuer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.operators.components import connected_components
from bellwether.operators.listings import select_all_stocks
from bellwether.operators.skew import salted_join


def resolve_issuers(stocks: DataFrame) -> DataFrame:
    """Assign each stock an issuer id: the lowest id among stocks transitively linked by symbol or company name."""
    company_expr = r"trim(regexp_replace(lower(company), r'\s+', ' '))"
    names = select_all_stocks(
        stocks, f"posexplode(array(marketsymbol, {company_expr})) AS (kind, name)"
    ).filter("name != ''")
    name_counts = names.groupBy("kind", "name").agg(
        F.expr("min(stock_id) AS parent"), F.expr("count(*) AS uses")
    )
    # Linking each stock to the lowest id with the same name gives the same connected components as linking all pairs.
    edges = salted_join(
        names, name_counts.filter("uses > 1"), ["kind", "name"], salt_by=["stock_id"]
    )
    roots = connected_components(
        edges.filter("stock_id > parent").selectExpr("stock_id AS child", "parent")
    )

    stock_issuers = (
        select_all_stocks(stocks, "inactive")
        .join(roots.withColumnRenamed("child", "stock_id"), "stock_id", "left")
        .withColumn("issuer_id", F.coalesce("parent", "stock_id"))
    )
    listing_counts = stock_issuers.groupBy("issuer_id").agg(
        F.expr("count(*) AS listings"),
        F.expr("count_if(NOT inactive) AS active_listings"),
    )
    stocks_with_counts = salted_join(
        stock_issuers, listing_counts, ["issuer_id"], salt_by=["stock_id"]
    )
    return stocks_with_counts.select(
        "stock_id", "issuer_id", "listings", "active_listings"
    )
