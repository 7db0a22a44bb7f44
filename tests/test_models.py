"""Test estimators and trained models against brute-force NumPy references and synthetic ground truth."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from bellwether.models import basket, correlated
from bellwether.plans import research, stock_reports
from bellwether.plans.sample_dates import HOLDOUT_START
from bellwether.runtime import checkpoint_with_aggregate
from bellwether.sources.tables import OBSERVATIONS
from bellwether.sources.warehouse import read_table
from tests.support import assert_results_equal, make_bar, rows_of, write_tables

DAYS = [date(2023, 10, 1) + timedelta(days=offset) for offset in range(241)]
KEY = ["stock_id", "observation_date"]


def closes_from_returns(returns):
    return [f"{close:.4f}" for close in 1000 * np.exp(np.cumsum([0, *returns]))]


def bars_from_returns(stock_id, returns):
    return [
        make_bar(stock_id, day, close)
        for day, close in zip(DAYS, closes_from_returns(returns))
    ]


@pytest.fixture(scope="module")
def sectors_dir(tmp_path_factory):
    """Write eight sectors of fifteen stocks each, with within-sector cosine similarity near 0.8.

    Also includes exact duplicate series, a constant-price stock and a stock with a short history.
    """
    rng = np.random.default_rng(0)
    returns = np.repeat(rng.normal(0, 0.02, (8, 240)), 15, axis=0) + rng.normal(
        0, 0.01, (120, 240)
    )
    all_series = [*returns, *returns[[0, 0, 0, 1]], np.zeros(240), returns[0, :50]]
    rows = [
        row
        for stock_id, series in enumerate(all_series)
        for row in bars_from_returns(stock_id, series)
    ]
    edge_case_rows = [
        make_bar(0, None, 5),
        make_bar(0, DAYS[3], 5),
        make_bar(500, DAYS[3], None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("sectors"), observations=rows + edge_case_rows
    )


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def parametrize_folder(*fixture_names):
    return pytest.mark.parametrize("folder", fixture_names, indirect=True)


def daily_bars(data_dir):
    bars_pdf = pd.read_parquet(f"{data_dir}/observations.parquet").dropna(
        subset="observation_date"
    )
    return (
        bars_pdf.sort_values("id")
        .drop_duplicates(KEY)
        .sort_values(KEY)
        .astype({"close_price": float})
    )


def compute_log_returns(data_dir):
    bars_pdf = daily_bars(data_dir).query("close_price > 0")
    return bars_pdf.assign(
        value=np.log(bars_pdf.close_price).groupby(bars_pdf.stock_id).diff()
    ).query("abs(value) <= 0.3")


def build_return_matrix(data_dir):
    return compute_log_returns(data_dir).pivot(
        index="stock_id", columns="observation_date", values="value"
    )


def build_normalized_return_matrix(data_dir):
    matrix = build_return_matrix(data_dir).dropna(thresh=100).fillna(0)
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0).dropna()


def test_factor_loadings_are_null_for_constant_prices(spark, tmp_path):
    data_dir = write_tables(tmp_path, observations=bars_from_returns(1, [0, 0]))
    assert rows_of(research.market_factor_loadings(spark, data_dir)) == [(1, 2, None)]


@pytest.mark.parametrize(
    ("folder", "sizes"),
    [("sample_dir", {}), ("sectors_dir", {"typical_bucket": 1, "block_size": 4})],
    indirect=["folder"],
)
def test_correlated_pairs_have_perfect_precision_and_high_recall(spark, folder, sizes):
    vectors = build_normalized_return_matrix(folder)
    cosines = (vectors @ vectors.T).stack()
    expected = {
        pair: cosine
        for pair, cosine in cosines.items()
        if pair[0] < pair[1] and cosine >= 0.8
    }
    actual = rows_of(
        correlated.find_correlated_pairs(
            read_table(spark, folder, OBSERVATIONS), 0.8, **sizes
        )
    )
    assert all(
        similarity == pytest.approx(expected[left_id, right_id])
        for left_id, right_id, similarity in actual
    )
    assert len({row[:2] for row in actual}) == len(actual) >= 0.95 * len(expected) > 20


@pytest.mark.parametrize("signs", [(1,), (1, 1, -1)])
def test_fewer_distinct_stocks_than_clusters(spark, tmp_path, signs):
    rows = [
        row
        for stock_id, sign in enumerate(signs)
        for row in bars_from_returns(stock_id, [0.01 * sign, -0.01 * sign] * 60)
    ]
    clusters_pdf = research.cluster_stocks(
        spark, write_tables(tmp_path, observations=rows)
    ).toPandas()
    assert (len(clusters_pdf), clusters_pdf.cluster_id.nunique()) == (
        len(signs),
        len(set(signs)),
    )
    assert np.allclose(clusters_pdf.distance, 0)


def split_train_holdout(pdf):
    """Add lag features, keep rows with at least 20 prior observations and split at the holdout date."""
    values_by_stock = pdf.groupby("stock_id").value
    trailing_mean = values_by_stock.transform(
        lambda values: values.shift().rolling(20).mean()
    )
    pdf = pdf.assign(one=1.0, previous=values_by_stock.shift(), recent=trailing_mean)
    pdf = pdf.dropna(subset="recent")
    return (
        pdf[pdf.observation_date < HOLDOUT_START],
        pdf[pdf.observation_date >= HOLDOUT_START],
    )


@pytest.mark.parametrize(
    "job", [research.forecast_volume, research.predict_large_moves]
)
def test_forecasts_have_no_target_leakage(spark, tmp_path, job):
    rng = np.random.default_rng(0)
    history = [
        {**row, "volume": int(rng.integers(1, 999))}
        for row in bars_from_returns(1, rng.normal(0, 0.03, 200))
    ]
    last_close = float(history[-1]["close_price"])
    predictions = []
    for growth in (1.0, 1.2):
        observations = [
            *history,
            make_bar(
                1, DAYS[201], f"{last_close * growth:.2f}", volume=int(10**growth)
            ),
        ]
        data_dir = write_tables(tmp_path / str(growth), observations=observations)
        predictions.append([row[3] for row in rows_of(job(spark, data_dir))])
    assert len(predictions[0]) == 19 and predictions[0] == pytest.approx(predictions[1])


@pytest.mark.parametrize(
    ("job", "constant"),
    [(research.forecast_volume, math.log(101)), (research.predict_large_moves, 0)],
)
def test_forecasts_handle_empty_or_constant_training_data(
    spark, tmp_path, job, constant
):
    data_dir = write_tables(tmp_path, observations=bars_from_returns(1, np.zeros(200)))
    assert {row[3] for row in rows_of(job(spark, data_dir, holdout_start=DAYS[0]))} == {
        None
    }
    assert [row[3] for row in rows_of(job(spark, data_dir))] == pytest.approx(
        [constant] * 18
    )
    with pytest.raises(FileNotFoundError):
        job(spark, data_dir, retrain=False)


def test_predicts_large_moves_in_session_with_observed_metrics(spark, tmp_path):
    checkpoint_with_aggregate(spark.range(3), "max(id)")
    data_dir = write_tables(
        tmp_path,
        observations=bars_from_returns(
            1, np.random.default_rng(0).normal(0, 0.03, 240)
        ),
    )
    predictions = research.predict_large_moves(spark, data_dir).collect()
    assert sorted(row.observation_date for row in predictions) == [
        day for day in DAYS if day >= HOLDOUT_START
    ]
    assert all(0 < row.probability < 1 for row in predictions)


def test_basket_recovers_index_weights_or_reports_failure_status(spark, tmp_path):
    returns = np.random.default_rng(0).normal(0, 0.02, (40, 240))
    true_weights = {3: 0.5, 17: 0.3, 29: 0.2}
    levels = 1e6 * np.cumprod(
        [
            1,
            *(
                1
                + sum(
                    weight * np.expm1(returns[i]) for i, weight in true_weights.items()
                )
            ),
        ]
    )
    data_dir = write_tables(
        tmp_path,
        stocks=[{"id": stock_id, "inactive": stock_id == 0} for stock_id in range(42)],
        observations=[
            row
            for i, series in enumerate([returns[3], *returns[1:]])
            for row in bars_from_returns(i, series)
        ],
        market_indexes=[{}, {}, {}, {}, {"inactive": True}],
        index_members=[
            {"index_id": index_id, "stock_id": i}
            for index_id in (1, 1, 2, 3, 5)
            for i in range(43)
        ],
        index_observations=[
            {
                "index_id": index_id,
                "observation_date": day,
                "close_value": f"{level:.2f}",
            }
            for index_id, days in ((1, DAYS), (2, DAYS[:10]), (4, DAYS), (5, DAYS))
            for day, level in zip(days, levels)
        ],
    )
    basket_rows = research.index_tracking_basket(
        spark, data_dir, basket_size=3
    ).collect()
    assert {
        row.stock_id: row.weight for row in basket_rows if row.index_id == 1
    } == pytest.approx(true_weights, abs=1e-4)
    assert (
        max(
            row.fit_tracking_error + row.holdout_tracking_error
            for row in basket_rows
            if row.index_id == 1
        )
        < 1e-4
    )
    assert {
        (row.index_id, row.fit_days, row.status, row.holdout_tracking_error is None)
        for row in basket_rows
    } == {
        (1, 182, "ok", False),
        (2, 9, "ok", True),
        (3, 0, "no_index_returns", True),
        (4, 182, "no_member_returns", True),
    }


def test_large_index_basket_matches_greedy_search_over_all_members(spark, tmp_path):
    rng = np.random.default_rng(0)
    levels = np.round(1e6 * np.cumprod(1 + rng.normal(0, 0.01, 31)), 2)
    data_dir = write_tables(
        tmp_path,
        stocks=[{"id": stock_id} for stock_id in range(2100)],
        observations=[
            row
            for stock_id in range(2100)
            for row in bars_from_returns(stock_id, rng.normal(0, 0.02, 30))
        ],
        market_indexes=[{}],
        index_members=[
            {"index_id": 1, "stock_id": stock_id} for stock_id in range(2100)
        ],
        index_observations=[
            {"index_id": 1, "observation_date": day, "close_value": level}
            for day, level in zip(DAYS, levels)
        ],
    )
    active_returns = np.expm1(build_return_matrix(data_dir).to_numpy()) - (
        levels[1:] / levels[:-1] - 1
    )
    selected_ids = [np.sum(active_returns**2, axis=1).argmin()]
    weights = np.ones(1)
    while len(selected_ids) < 4:
        residual = weights @ active_returns[selected_ids]
        directions = active_returns - residual
        step_sizes = np.maximum(-(directions @ residual), 0) / np.maximum(
            np.sum(directions**2, axis=1), 1e-30
        )
        selected_ids.append(
            np.sum((residual + step_sizes[:, None] * directions) ** 2, axis=1).argmin()
        )
        weights = np.linalg.inv(
            active_returns[selected_ids] @ active_returns[selected_ids].T
        ).sum(axis=1)
        weights /= weights.sum()
    actual = rows_of(
        research.index_tracking_basket(spark, data_dir, basket_size=4),
        "stock_id",
        "weight",
    )
    assert dict(actual) == pytest.approx(dict(zip(selected_ids, weights)))


def test_small_indexes_skip_per_iteration_shuffle_and_match_distributed_result(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    returns = rng.normal(0, 0.02, (6, 30))
    levels = np.round(1e6 * np.cumprod(1 + rng.normal(0, 0.01, 31)), 2)
    data_dir = write_tables(
        tmp_path,
        stocks=[{"id": stock_id} for stock_id in range(12)],
        observations=[
            row
            for stock_id in range(12)
            for row in bars_from_returns(stock_id, returns[stock_id // 2])
        ],
        market_indexes=[{"id": size} for size in (1, 8, 12)],
        index_members=[
            {"index_id": size, "stock_id": stock_id}
            for size in (1, 8, 12)
            for stock_id in range(size)
        ],
        index_observations=[
            {"index_id": size, "observation_date": day, "close_value": level}
            for size in (1, 8, 12)
            for day, level in zip(DAYS, levels)
        ],
    )
    with monkeypatch.context() as patch:
        patch.delattr(basket, "_add_picks")
        task_local_result = research.index_tracking_basket(
            spark, data_dir, 3, DAYS[25]
        ).toArrow()
    monkeypatch.setattr(basket, "TASK_MEMBERS", 1)
    assert_results_equal(
        task_local_result, research.index_tracking_basket(spark, data_dir, 3, DAYS[25])
    )
    assert task_local_result.num_rows == 7 and all(
        stock_id % 2 == 0 for stock_id in task_local_result["stock_id"].to_pylist()
    )


def test_thinly_traded_stock_is_not_flagged_for_bad_ticks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, observations=bars_from_returns(1, [0.06, -0.06, 0, 0, 0, 0] * 40)
    )
    assert set(rows_of(research.bad_tick_scores(spark, data_dir), "verdict")) == {
        ("normal",)
    }


def test_bad_ticks_score_high_while_splits_and_level_shifts_score_low(spark, tmp_path):
    returns = np.random.default_rng(0).normal(0, 0.015, 240)
    returns[[49, 99]] = math.log(1 / 3), 0.25
    rows = bars_from_returns(1, returns)
    # Inject bad ticks, including misplaced decimal points (two on consecutive days) and a zero price.
    price_columns = ("open_price", "high_price", "low_price", "close_price")
    injected_errors = {
        20: (["close_price"], 10),
        70: (price_columns, 100),
        71: (price_columns, 100),
        130: (["high_price"], 10),
    }
    injected_errors |= {
        160: (price_columns, 0),
        200: (price_columns, 0.7),
        240: (["close_price"], 10),
    }
    for position, (columns, multiplier) in injected_errors.items():
        rows[position] |= {
            column: f"{float(rows[position][column]) * multiplier:.4f}"
            for column in columns
        }
    edge_case_rows = [
        make_bar(2, DAYS[0], 5),
        make_bar(2, DAYS[1], None),
        make_bar(2, None, 5),
        *bars_from_returns(3, np.zeros(30)),
    ]
    scores_pdf = research.bad_tick_scores(
        spark, write_tables(tmp_path, observations=rows + edge_case_rows)
    ).toPandas()
    scores_pdf = scores_pdf.set_index(scores_pdf.id - 1)
    assert len(scores_pdf) == 241 + 1 + 31 and scores_pdf.score.between(0, 1).all()
    assert (
        set(scores_pdf.index[scores_pdf.score > 0.9])
        == set(injected_errors)
        == set(scores_pdf.index[scores_pdf.score > 0.2])
    )
    assert set(scores_pdf.index[scores_pdf.verdict == "level_shift"]) == {50, 100}


@pytest.mark.parametrize(
    "job",
    [
        research.market_factor_loadings,
        research.correlated_pairs,
        research.cluster_stocks,
        research.forecast_volume,
        research.predict_large_moves,
        research.index_tracking_basket,
        research.bad_tick_scores,
        stock_reports.return_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows_of(job(spark, empty_dir)) == []
