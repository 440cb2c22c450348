"""Demand models checked against independent NumPy fits and against the mean predictor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecount.operators import models as md
from carecount.operators.features import FEATURES
from carecount.sources import store
from carecount.sources.tables import read_star


@pytest.fixture(scope="module")
def feature_set(spark, small_dir):
    star = read_star(spark, small_dir)
    fs = md.build_feature_set(star.visits, star.plans, star.facilities, star.services)
    table = store.materialized(fs.table, store.work_dir(spark, small_dir, "test_features"))
    return md.FeatureSet(table, fs.stages)


@pytest.fixture(scope="module")
def matrix(feature_set):
    pdf = feature_set.table.toPandas().sort_values("visit_id")
    return pdf


def _train_xy(pdf, cols, min_label=None):
    train = pdf[(pdf.split == "train") & pdf.label.notna()]
    if min_label is not None:
        train = train[train.label >= min_label]
    return train[cols].to_numpy(float), train.label.to_numpy(float)


def _varying(x):
    return [i for i in range(x.shape[1]) if np.std(x[:, i]) > 0]


def test_linear_matches_least_squares(feature_set, matrix):
    model = md.fit_model("linear", feature_set)
    got = md.predictions(model, feature_set.table).toPandas().sort_values("visit_id")
    x, y = _train_xy(matrix, list(FEATURES))
    keep = _varying(matrix[list(FEATURES)].to_numpy(float))
    design = np.column_stack([np.ones(len(x)), x[:, keep]])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    all_x = matrix[list(FEATURES)].to_numpy(float)[:, keep]
    expected = np.column_stack([np.ones(len(all_x)), all_x]) @ coef
    assert np.allclose(got.prediction.to_numpy(), expected, rtol=1e-6, atol=1e-6)


def _poisson_irls(x, y, iters=100):
    design = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(design.shape[1])
    beta[0] = math.log(max(y.mean(), 1e-9))
    for _ in range(iters):
        mu = np.exp(design @ beta)
        z = design @ beta + (y - mu) / mu
        w = mu
        new = np.linalg.solve(design.T @ (design * w[:, None]), design.T @ (w * z))
        if np.max(np.abs(new - beta)) < 1e-10:
            beta = new
            break
        beta = new
    return beta


def test_poisson_matches_irls(feature_set, matrix):
    model = md.fit_model("poisson", feature_set)
    got = md.predictions(model, feature_set.table).toPandas().sort_values("visit_id")
    x, y = _train_xy(matrix, list(FEATURES), min_label=0)
    keep = _varying(x)
    beta = _poisson_irls(x[:, keep], y)
    all_x = matrix[list(FEATURES)].to_numpy(float)[:, keep]
    expected = np.exp(np.column_stack([np.ones(len(all_x)), all_x]) @ beta)
    assert np.allclose(got.prediction.to_numpy(), expected, rtol=1e-4)
    mu = np.exp(np.column_stack([np.ones(len(x)), x[:, keep]]) @ beta)
    log_fact = np.array([math.lgamma(v + 1) for v in y])
    llf = np.sum(y * np.log(mu) - mu - log_fact)
    llnull = np.sum(y * np.log(y.mean()) - y.mean() - log_fact)
    stats = md.poisson_fit_stats(model)
    assert stats["rows"] == len(y)
    assert stats["aic"] == pytest.approx(2 * (len(keep) + 1) - 2 * llf, rel=1e-6)
    assert stats["pseudo_r2"] == pytest.approx(1 - llf / llnull, rel=1e-6)


@pytest.mark.parametrize("model_type", ["random_forest", "gradient_boosting"])
def test_trees_beat_the_mean(feature_set, matrix, model_type):
    model = md.fit_model(model_type, feature_set)
    scored = md.predictions(model, feature_set.table)
    metrics = {r["split"]: r for r in md.split_metrics(scored).collect()}
    assert metrics["test"]["r2"] > 0
    assert scored.where(F.col("prediction").isNull()).count() == 0
    if model_type == "random_forest":
        lo, hi = matrix[(matrix.split == "train") & matrix.label.notna()].label.agg(["min", "max"])
        p = scored.agg(F.min("prediction"), F.max("prediction")).first()
        assert lo <= p[0] and p[1] <= hi


def test_cross_validation_folds(feature_set):
    row = md.cross_validate(feature_set).first()
    assert row["folds"] == 5 and row["cv_r2_mean"] is not None and row["cv_r2_std"] >= 0
    capped = md.cross_validate(feature_set, max_rows=1).first()
    assert capped["cv_r2_mean"] is None and capped["cv_r2_std"] is None
