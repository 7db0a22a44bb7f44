"""Fit small long-only baskets that track an index.

Because the weights sum to 1, a basket's daily excess return over its index (``gap`` in column names) is the weighted
sum of its members' excess returns. Baskets are built by greedy forward selection: each iteration scores every member
against the current residual, adds the best one, and refits only the stocks selected so far. An index with up to
``TASK_MEMBERS`` members is shuffled once and fitted in a single task. The few larger indexes stay distributed across
tasks and run one job per iteration. Both paths produce the same baskets.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.batches import Columns, map_groups
from bellwether.functions.expressions import evaluated_once
from bellwether.models.vectors import as_matrix, dot, build_return_vectors
from bellwether.operators.bars import INDEX_SERIES
from bellwether.operators.indicators import TRADING_DAYS_PER_YEAR
from bellwether.operators.listings import select_active_indexes, select_active_stocks
from bellwether.operators.memberships import SERIES_FAN_OUT, join_to_indexes
from bellwether.operators.skew import salted_join
from bellwether.operators.trading_days import build_trading_calendar
from bellwether.runtime import (
    checkpoint_rows,
    run_concurrently,
    register_module_by_value,
    stored,
)

register_module_by_value(__name__)

# Minimum relative reduction in squared error required to add a stock. This is also the stopping criterion.
MIN_IMPROVEMENT = 1e-9
TASK_MEMBERS = 2048

_RESULT_COLUMN_TYPES = {
    "index_id": "bigint",
    "fit_days": "int",
    "stock_ids": "array<bigint>",
    "weights": "array<double>",
    "squared_gap": "double",
    "holdout_variance": "double",
}
_BASKET_SCHEMA = """index_id bigint, fit_days int, stock_ids array<bigint>, weights array<double>, gaps array<double>,
    basket_gap array<double>, squared_gap double, holdout_variance double, growing boolean"""


def fit_tracking_baskets(
    observations: DataFrame,
    index_observations: DataFrame,
    stocks: DataFrame,
    indexes: DataFrame,
    memberships: DataFrame,
    basket_size: int,
    fit_before: date,
) -> DataFrame:
    """Select up to ``basket_size`` active members per active index, with positive weights that sum to 1.

    The weights minimise the squared error between basket and index daily returns over the ``fit_days`` before
    ``fit_before``, with no minimum history. Tracking error (the annualised root mean square excess return) is reported
    for both the fit period and the later holdout period. An index without a basket gets a single row with ``status``
    ``no_index_returns``, or ``no_member_returns`` if no active member's price moved before that date. All other rows
    have ``status`` ``ok``.
    """
    if basket_size < 1:
        raise ValueError("A basket must hold at least one stock.")
    calendar = checkpoint_rows(build_trading_calendar(index_observations))
    fit_returns_sql = f"slice(vector, 1, {calendar.where(F.col('observation_date') < fit_before).count()})"
    candidates = build_return_vectors(observations, calendar).where(
        f"exists({fit_returns_sql}, value -> value != 0)"
    )
    targets = build_return_vectors(
        index_observations, calendar, INDEX_SERIES, "NULL"
    ).selectExpr(
        "index_id",
        "vector AS target",
        f"size(array_compact({fit_returns_sql})) AS fit_days",
    )
    candidates, targets = run_concurrently(
        observations.sparkSession,
        lambda: stored(
            candidates.join(select_active_stocks(stocks), "stock_id").select(
                "stock_id", "vector"
            )
        ),
        lambda: stored(targets),
    )
    baskets = _select_baskets_greedily(
        _compute_excess_returns(candidates, targets.where("fit_days > 0"), memberships),
        basket_size,
    )
    holdings = baskets.selectExpr(
        "index_id",
        "inline(arrays_zip(stock_ids, weights)) AS (stock_id, weight)",
        f"sqrt(squared_gap / fit_days * {TRADING_DAYS_PER_YEAR}) AS fit_tracking_error",
        f"sqrt(holdout_variance * {TRADING_DAYS_PER_YEAR}) AS holdout_tracking_error",
    )
    status = "CASE WHEN weight > 0 THEN 'ok' WHEN fit_days > 0 THEN 'no_member_returns' ELSE 'no_index_returns' END"
    return (
        select_active_indexes(indexes)
        .join(targets, "index_id", "left")
        .join(holdings, "index_id", "left")
        .selectExpr(
            *holdings.columns,
            "coalesce(fit_days, 0) AS fit_days",
            f"{status} AS status",
        )
    )


def _compute_excess_returns(
    candidates: DataFrame, targets: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compute each member's return minus its index's return, skipping days with no index return."""
    member_returns = join_to_indexes(candidates, memberships)
    paired_returns = salted_join(
        member_returns,
        targets,
        ["index_id"],
        salt_by=["stock_id"],
        fan_out=SERIES_FAN_OUT,
        sized_by=memberships,
    )
    excess_returns = F.expr(
        "array_compact(zip_with(vector, target, (own, wanted) -> expm1(own) - expm1(wanted)))"
    )
    squared_norm = dot("slice(gap, 1, fit_days)", "slice(gap, 1, fit_days)").alias(
        "own_square"
    )
    return stored(
        evaluated_once(paired_returns, gap=excess_returns).select(
            "index_id", "fit_days", "stock_id", "gap", squared_norm
        )
    )


def _select_baskets_greedily(members: DataFrame, basket_size: int) -> DataFrame:
    """Start from each index's best-tracking member, then repeatedly add the one with the largest line-search gain."""
    large_indexes = stored(
        members.groupBy("index_id")
        .count()
        .where(f"count > {TASK_MEMBERS}")
        .select("index_id")
    )
    small_index_members, large_index_members = (
        salted_join(members, large_indexes, ["index_id"], how, salt_by=["stock_id"])
        for how in ("left_anti", "left_semi")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    baskets = stored(
        map_groups(
            small_index_members,
            "index_id",
            partial(_fit_baskets_in_task, basket_size),
            schema,
            order=["stock_id"],
        )
    )
    if large_indexes.isEmpty():
        return baskets
    return baskets.union(
        _fit_baskets_distributed(stored(large_index_members), basket_size).select(
            *_RESULT_COLUMN_TYPES
        )
    )


def _fit_baskets_in_task(basket_size: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    _, starts = np.unique(batch["index_id"].to_numpy(), return_index=True)
    baskets = [
        _fit_basket(batch[start:stop], basket_size)
        for start, stop in pairwise([*starts, batch.num_rows])
    ]
    yield {name: [basket[name] for basket in baskets] for name in _RESULT_COLUMN_TYPES}


def _fit_basket(members: pa.RecordBatch, basket_size: int) -> dict:
    """Fit the basket for one index. ``members`` must be sorted by stock id so that ties resolve to the lowest id."""
    stock_ids = members["stock_id"].to_numpy()
    squared_norms = members["own_square"].to_numpy()
    basket = {name: members[name][0].as_py() for name in ("index_id", "fit_days")}
    excess_returns = as_matrix(members["gap"])
    best_row = squared_norms.argmin()
    while (
        basket := _try_add_candidate(
            basket | {"stock_id": stock_ids[best_row], "gap": excess_returns[best_row]},
            basket_size,
        )
    )["growing"]:
        # cumsum uses the same summation order as ``dot``, so near ties resolve as they do in the distributed path.
        dot_products = np.cumsum(
            excess_returns[:, : basket["fit_days"]] * basket["basket_gap"], axis=1
        )[:, -1]
        squared_error = basket["squared_gap"]
        gains = np.maximum(squared_error - dot_products, 0) ** 2 / np.maximum(
            squared_norms - 2 * dot_products + squared_error, 1e-30
        )
        best_row = np.where(np.isin(stock_ids, basket["stock_ids"]), -1, gains).argmax()
    return basket


def _fit_baskets_distributed(members: DataFrame, basket_size: int) -> DataFrame:
    def select_best_candidates(scored: DataFrame, gain_sql: str) -> DataFrame:
        best_candidate = F.expr(
            f"max_by(struct(fit_days, stock_id, gap), struct({gain_sql}, ~stock_id)) AS pick"
        )
        return scored.groupBy("index_id").agg(best_candidate)

    def refit_baskets(baskets: DataFrame) -> DataFrame:
        return stored(
            baskets.mapInPandas(partial(_add_picks, basket_size), _BASKET_SCHEMA)
        )

    iterations = [
        refit_baskets(
            select_best_candidates(members, "-own_square").select("index_id", "pick.*")
        )
    ]
    while not (
        unfinished := iterations[-1].where("growing").drop("fit_days")
    ).isEmpty():
        residuals = unfinished.select(
            "index_id", "stock_ids", "basket_gap", "squared_gap"
        )
        candidates = salted_join(members, residuals, ["index_id"], salt_by=["stock_id"])
        scored = evaluated_once(
            candidates, overlap=dot("slice(gap, 1, fit_days)", "basket_gap")
        )
        gain_sql = "pow(greatest(squared_gap - overlap, 0), 2) / greatest(own_square - 2 * overlap + squared_gap, 1e-30)"
        best_candidates = select_best_candidates(
            scored, f"if(array_contains(stock_ids, stock_id), -1, {gain_sql})"
        )
        iterations.append(
            refit_baskets(
                unfinished.join(best_candidates, "index_id").select(
                    *unfinished.columns, "pick.*"
                )
            )
        )
    return reduce(DataFrame.union, iterations).where("NOT growing")


def _add_picks(
    basket_size: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            [_try_add_candidate(row, basket_size) for row in batch.to_dict("records")]
        )


def _try_add_candidate(basket: dict, basket_size: int) -> dict:
    """Refit the basket with the candidate stock, or keep it and mark it finished if the fit does not improve."""
    stock_id = basket.pop("stock_id")
    candidate_excess_returns = basket.pop("gap")
    fit_days = basket["fit_days"]
    stock_ids = np.array([*basket.get("stock_ids", ()), stock_id])
    previous_error = basket.get("squared_gap", np.inf)
    if previous_error == 0 or stock_id in stock_ids[:-1]:
        return basket | {"growing": False}
    excess_returns = np.append(
        basket.get("gaps", ()), candidate_excess_returns
    ).reshape(len(stock_ids), -1)
    selected_rows, weights = _fit_long_only_weights(excess_returns[:, :fit_days])
    fit_residuals, holdout_residuals = np.split(
        weights @ excess_returns[selected_rows], [fit_days]
    )
    if fit_residuals @ fit_residuals >= (1 - MIN_IMPROVEMENT) * previous_error:
        return basket | {"growing": False}
    return basket | {
        "stock_ids": stock_ids[selected_rows],
        "weights": weights,
        "gaps": excess_returns[selected_rows].ravel(),
        "basket_gap": fit_residuals,
        "squared_gap": fit_residuals @ fit_residuals,
        "holdout_variance": (
            np.mean(holdout_residuals**2) if len(holdout_residuals) else None
        ),
        "growing": len(selected_rows) < basket_size,
    }


def _fit_long_only_weights(gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and least-squares weights that sum to 1, dropping rows until all weights are positive."""
    selected_rows = np.arange(len(gaps))
    while len(selected_rows) > 1:
        gram_matrix = gaps[selected_rows] @ gaps[selected_rows].T
        ridge = 1e-10 * gram_matrix.trace() * np.eye(len(selected_rows))
        weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(selected_rows)))
        if weights.min() > 0:
            return selected_rows, weights / weights.sum()
        selected_rows = np.delete(selected_rows, weights.argmin())
    return selected_rows, np.ones(1)
