"""Tests for forecast models: accuracy on held-out years and absence of data leakage."""

import json
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from freshet.operators import features, forecasting, learners
from freshet.operators.learners import BoostedTrees, least_squares
from tests.builders import make_hourly_df


def compute_mean_errors(forecasts_pdf: pd.DataFrame) -> pd.DataFrame:
    errors = (
        forecasts_pdf[["s3", "predicted"]].sub(forecasts_pdf["actual"], axis=0).abs()
    )
    return errors.dropna().groupby(forecasts_pdf["horizon_h"]).mean()


def test_boosted_trees_learn_feature_interaction_and_missing_values():
    rng = np.random.default_rng(1)
    inputs = rng.uniform(size=(6000, 4))
    inputs[rng.random(6000) < 0.2, 2] = np.nan
    targets = 10 * (inputs[:, 0] > 0.5) * inputs[:, 1] + 4 * np.isnan(inputs[:, 2])
    predicted = BoostedTrees()(inputs[:5000], targets[:5000], inputs[5000:])
    assert np.abs(predicted - targets[5000:]).mean() < 0.2 * targets.std()


def test_single_tree_uses_all_training_rows():
    x_train = np.arange(30_000.0)[:, None] % 4
    targets = 100 * x_train[:, 0] + np.random.default_rng(1).normal(size=len(x_train))
    model = BoostedTrees(trees=1, rate=1, depth=3, leaf_penalty=1e-9)
    means = [targets[x_train[:, 0] == value].mean() for value in range(4)]
    assert model(x_train, targets, x_train[:4]) == pytest.approx(means, abs=1e-9)


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(3)
    x_train = rng.integers(5, size=(400, 3)).astype(float)
    targets = x_train[:, 0] * x_train[:, 1] - x_train[:, 2] + rng.normal(size=400)
    fitted = np.zeros(400)
    splits = [column > threshold for column in x_train.T for threshold in range(5)]

    def compute_leaf_values(leaf_ids):
        return (np.bincount(leaf_ids, targets - fitted) / (np.bincount(leaf_ids) + 1))[
            leaf_ids
        ]

    for _ in range(10):
        leaf_ids = np.zeros(400, dtype=int)
        for _ in range(3):
            candidates = (2 * leaf_ids + split for split in splits)
            leaf_ids = max(
                candidates,
                key=lambda candidate: compute_leaf_values(candidate)
                @ (targets - fitted),
            )
        fitted += 0.3 * compute_leaf_values(leaf_ids)
    model = BoostedTrees(trees=10, rate=0.3, depth=3, input_share=1)
    assert model(x_train, targets, x_train) == pytest.approx(fitted, abs=1e-9)


def test_tree_accumulates_counts_and_sums_in_single_pass(monkeypatch):
    pass_sizes = []

    def spy_bincount(indices, *args, **kwargs):
        pass_sizes.append(len(indices))
        return np.bincount(indices, *args, **kwargs)

    def spy_add_at(totals, indices, weights):
        pass_sizes.append(len(indices))
        np.add.at(totals, indices, weights)

    patched_attrs = vars(np) | {
        "bincount": spy_bincount,
        "add": SimpleNamespace(at=spy_add_at),
    }
    monkeypatch.setattr(
        learners, "np", SimpleNamespace(**patched_attrs | {"random": np.random})
    )
    x_train = np.arange(1000.0)[:, None] % 4
    predicted = BoostedTrees(trees=1, rate=1, depth=2)(
        x_train, 8.0 * (x_train[:, 0] > 1), x_train[:4]
    )
    assert predicted == pytest.approx([0, 0, 8 * 500 / 501, 8 * 500 / 501])
    assert pass_sizes == [1000, 1000, 500, 1000]


def test_least_squares_splits_weight_between_duplicate_features():
    x = np.arange(10.0)
    predicted = least_squares(
        np.column_stack([x, x]), 4 * x + 1, np.array([[1, np.nan]])
    )
    assert predicted == pytest.approx([3])


def test_forecasts_are_deterministic_and_do_not_leak_future_data(spark):
    start, n_hours = datetime(2022, 5, 1), 17_000
    rain = np.random.default_rng(2).exponential(size=n_hours) ** 3
    inflow = 5 + np.convolve(rain, np.hanning(12))[:n_hours]

    def run_forecast(inflows):
        series = {
            "rain_mm": rain,
            "outflow": [None] * n_hours,
            "storage_pct": [50] * n_hours,
        }
        features_df = features.with_dam_features(
            make_hourly_df(spark, start, inflow=inflows, **series)
        )
        forecasts = forecasting.forecast_test_years(features_df, horizons=[6]).toArrow()
        return forecasts.sort_by("hidx")["predicted"].to_pylist()

    perturbed_inflow = np.concatenate([inflow[:-100], 1000 + inflow[-100:]])
    baseline = run_forecast(inflow)
    perturbed = run_forecast(perturbed_inflow)
    assert len(baseline) > forecasting.MIN_TEST_ROWS
    assert baseline[:-100] == perturbed[:-100] and baseline != perturbed
