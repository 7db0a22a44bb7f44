"""Next-day forecasts of trading volume and of large price moves.

An *example* is a bar with at least ``LOOKBACK_BARS`` preceding bars. Its features use only preceding bars.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellwether.operators.bars import STOCK_SERIES, daily_bars, log_returns

LOOKBACK_BARS = 20
LARGE_MOVE_THRESHOLD = 0.03


@dataclass(frozen=True)
class ForecastSpec:
    """Configuration of a forecast: its example builder, target, estimator and output column."""

    name: str
    examples: Callable[[DataFrame], DataFrame]
    target: str
    estimator: Callable[[], Estimator]
    model_type: type[Model]
    output: str
    prediction: Callable[[], Column]

    def fit(self, examples: DataFrame) -> Model | None:
        """Train a model, or return None if ``examples`` is empty."""
        if examples.isEmpty():
            return None
        return self.estimator().fit(
            _vectorise_features(examples).withColumn(
                "label", F.col(self.target).cast("double")
            )
        )

    def predict(self, model: Model | None, examples: DataFrame) -> DataFrame:
        """Return the target and prediction for each example. Predictions are null if ``model`` is None."""
        if model is None:
            return examples.selectExpr(
                *STOCK_SERIES.day_key,
                self.target,
                f"CAST(NULL AS DOUBLE) AS {self.output}",
            )
        scored = model.transform(_vectorise_features(examples))
        return scored.select(
            *STOCK_SERIES.day_key, self.target, self.prediction().alias(self.output)
        )


def _build_volume_examples(observations: DataFrame) -> DataFrame:
    bars = (
        daily_bars(observations)
        .filter("volume > 0")
        .selectExpr(*STOCK_SERIES.day_key, "log1p(volume) AS log_volume")
    )
    return _with_trailing_means(bars, "log_volume")


def _build_move_examples(observations: DataFrame) -> DataFrame:
    abs_returns = log_returns(observations).selectExpr(
        *STOCK_SERIES.day_key, "abs(log_return) AS size"
    )
    return _with_trailing_means(abs_returns, "size").selectExpr(
        *STOCK_SERIES.day_key,
        f"size > {LARGE_MOVE_THRESHOLD}D AS large_move",
        "features",
    )


def _with_trailing_means(df: DataFrame, value_column: str) -> DataFrame:
    """Add ``features``: the means of the previous 1, 5, ``LOOKBACK_BARS`` and all preceding values.

    Rows with fewer than ``LOOKBACK_BARS`` preceding values are dropped.
    """
    preceding_window = STOCK_SERIES.by_date().rowsBetween(Window.unboundedPreceding, -1)
    running_totals = df.withColumns(
        {
            "total": F.sum(value_column).over(preceding_window),
            "bars": F.count(value_column).over(preceding_window),
        }
    )
    trailing_means = (
        (F.col("total") - F.lag("total", n).over(STOCK_SERIES.by_date())) / n
        for n in (1, 5, LOOKBACK_BARS)
    )
    return (
        running_totals.fillna({"total": 0.0})
        .withColumn("features", F.array(*trailing_means, F.try_divide("total", "bars")))
        .filter(f"bars >= {LOOKBACK_BARS}")
        .drop("total", "bars")
    )


def _vectorise_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


VOLUME_FORECAST = ForecastSpec(
    name="volume",
    examples=_build_volume_examples,
    target="log_volume",
    estimator=lambda: LinearRegression(solver="normal"),
    model_type=LinearRegressionModel,
    output="predicted_log_volume",
    prediction=lambda: F.col("prediction"),
)

LARGE_MOVE_FORECAST = ForecastSpec(
    name="large_moves",
    examples=_build_move_examples,
    target="large_move",
    estimator=lambda: LogisticRegression(family="binomial", tol=1e-4),
    model_type=LogisticRegressionModel,
    output="probability",
    prediction=lambda: vector_to_array("probability")[1],
)
