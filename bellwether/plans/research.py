"""Statistical analysis and machine learning jobs on the price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.models import (
    bad_ticks,
    basket,
    beta,
    clusters,
    correlated,
    factor,
    forecasts,
)
from bellwether.models.vectors import build_unit_vectors
from bellwether.operators.trading_days import build_trading_calendar
from bellwether.plans.common import read_memberships
from bellwether.plans.sample_dates import HOLDOUT_START
from bellwether.runtime import checkpoint_rows
from bellwether.sources.saved_models import load_model, save_model
from bellwether.sources.tables import (
    INDEX_OBSERVATIONS,
    MARKET_INDEXES,
    OBSERVATIONS,
    STOCKS,
    Table,
)
from bellwether.sources.warehouse import Warehouse, read_table, read_tables

# ``days`` holds the date of each element of ``mean``.
CLUSTER_MEANS = Table(
    "cluster_means",
    {
        "cluster_id": "int",
        "stock_count": "bigint",
        "days": "array<date>",
        "mean": "array<double>",
    },
)


def member_beta(spark: SparkSession, input_dir: str, min_days: int = 30) -> DataFrame:
    """Compute each member's beta against its index from daily returns."""
    input_dfs = read_tables(spark, input_dir, OBSERVATIONS, INDEX_OBSERVATIONS, STOCKS)
    return beta.compute_member_beta(
        *input_dfs, read_memberships(spark, input_dir), min_days
    )


def market_factor_loadings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the dominant common factor from daily returns and compute each stock's loading on it."""
    return factor.market_factor_loadings(read_table(spark, input_dir, OBSERVATIONS))


def correlated_pairs(
    spark: SparkSession, input_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Find stock pairs with correlated daily returns across all markets. The search may miss a few pairs."""
    return correlated.find_correlated_pairs(
        read_table(spark, input_dir, OBSERVATIONS), min_similarity
    )


def index_tracking_basket(
    spark: SparkSession,
    input_dir: str,
    basket_size: int = 10,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Fit a small weighted basket of members to track each index, and evaluate it on the holdout period.

    Active indexes for which no basket can be fitted are listed with the reason.
    """
    input_dfs = read_tables(
        spark, input_dir, OBSERVATIONS, INDEX_OBSERVATIONS, STOCKS, MARKET_INDEXES
    )
    return basket.fit_tracking_baskets(
        *input_dfs, read_memberships(spark, input_dir), basket_size, holdout_start
    )


def bad_tick_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score bars by how likely they are to be feed errors rather than real moves or splits."""
    return bad_ticks.score_bad_ticks(
        *read_tables(spark, input_dir, OBSERVATIONS, STOCKS)
    )


def cluster_stocks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, groups: int = 8
) -> DataFrame:
    """Cluster stocks by their returns to find candidate sector indexes, and store the centroids."""
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    observations = warehouse.read(OBSERVATIONS)
    assignments = clusters.assign_clusters(
        checkpoint_rows(build_unit_vectors(observations)), groups
    )
    trading_dates = (
        build_trading_calendar(observations)
        .select(F.sort_array(F.collect_list("observation_date")))
        .scalar()
    )
    centroids = warehouse.replace(
        CLUSTER_MEANS,
        clusters.cluster_means(assignments).withColumn("days", trading_dates),
    )
    return clusters.with_distance(assignments, centroids).select(
        "stock_id", "return_count", "cluster_id", "distance"
    )


def forecast_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    retrain: bool = True,
) -> DataFrame:
    """Train and save a model that forecasts each stock's next log volume, then score the holdout period.

    If ``retrain`` is false, score with the latest saved model.
    """
    return _run_forecast(
        Warehouse.open(spark, input_dir, output_dir),
        forecasts.VOLUME_FORECAST,
        holdout_start,
        retrain,
    )


def predict_large_moves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    retrain: bool = True,
) -> DataFrame:
    """Train and save a model for the probability of a daily move over 3%, then score the holdout period.

    If ``retrain`` is false, score with the latest saved model.
    """
    return _run_forecast(
        Warehouse.open(spark, input_dir, output_dir),
        forecasts.LARGE_MOVE_FORECAST,
        holdout_start,
        retrain,
    )


def _run_forecast(
    warehouse: Warehouse,
    spec: forecasts.ForecastSpec,
    holdout_start: date,
    retrain: bool,
) -> DataFrame:
    examples = spec.examples(warehouse.read(OBSERVATIONS))
    is_holdout = F.expr(f"observation_date >= DATE '{holdout_start}'")
    if retrain:
        examples = checkpoint_rows(examples)
        model = spec.fit(examples.filter(~is_holdout))
        if model is None:
            return spec.predict(None, examples.filter(is_holdout))
        save_model(warehouse, spec.name, model)
    # Score with the reloaded model: a newly fitted one references the session, which may not be serialisable.
    return spec.predict(
        load_model(warehouse, spec.name, spec.model_type), examples.filter(is_holdout)
    )
