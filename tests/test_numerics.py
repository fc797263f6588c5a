"""Fits and p-values against independent NumPy computations and closed forms."""

import math

import numpy as np
import pandas as pd
import pytest

from macrolens.functions.stats import betainc, f_test_p, pearson_p
from macrolens.operators import fits
from macrolens.plans import  recession, signals


def test_incomplete_beta_closed_forms():
    x = np.array([0.1, 0.35, 0.8])
    assert np.allclose(betainc(x, 1.0, 1.0), x)
    assert np.allclose(betainc(x, 3.0, 1.0), x ** 3)
    assert np.allclose(betainc(x, 1.0, 2.0), 1 - (1 - x) ** 2)


def test_pearson_p_matches_cauchy_tail_for_three_points():
    # With n = 3 the t statistic has one degree of freedom (Cauchy).
    for r in (0.2, 0.7, 0.95):
        t = r / math.sqrt(1 - r * r)
        want = 1 - 2 / math.pi * math.atan(abs(t))
        assert pearson_p(r, 3)[0] == pytest.approx(want, rel=1e-9)


def test_f_test_p_matches_closed_form_for_two_numerator_df():
    for f, d2 in ((0.5, 10.0), (3.0, 50.0), (9.0, 7.0)):
        want = (1 + 2 * f / d2) ** (-d2 / 2)
        assert f_test_p(f, 2, d2)[0] == pytest.approx(want, rel=1e-9)


def test_hp_trend_solves_the_normal_equations():
    rng = np.random.default_rng(1)
    y = np.cumsum(rng.normal(size=60))
    t = fits.hp_trend(y, 1600.0)
    d = np.diff(np.eye(60), 2, axis=0)
    assert np.allclose((np.eye(60) + 1600.0 * d.T @ d) @ t, y)
    line = 3.0 + 0.5 * np.arange(30)
    assert np.allclose(fits.hp_trend(line), line)
    assert np.allclose(fits.hp_trend(np.array([1.0, 5.0])), [1.0, 5.0])


@pytest.mark.parametrize("n", [3, 4, 5, 6, 300])
def test_hp_trend_equals_the_dense_solution(n):
    y = np.random.default_rng(n).normal(size=n).cumsum()
    d = np.diff(np.eye(n), 2, axis=0)
    assert np.allclose(fits.hp_trend(y, 1600.0), np.linalg.solve(np.eye(n) + 1600 * d.T @ d, y))


def test_hp_trend_of_a_very_long_series():
    y = np.random.default_rng(0).normal(size=200_000)
    t = fits.hp_trend(y)
    second = np.diff(t, 2)
    assert np.allclose(t + 1600 * np.convolve(second, [1, -2, 1]), y)


def test_hp_filter_trend_matches_numpy_per_series(spark, root):
    got = signals.hp_filter_trend(spark, root).toPandas()
    for _, g in got.groupby(["entity_id", "series_id"]):
        g = g.sort_values("quarter")
        assert np.allclose(g["trend"], fits.hp_trend(g["value"].to_numpy(float)), atol=1e-6)
        assert np.allclose(g["cycle"], g["value"] - g["trend"], atol=1e-9)


def test_output_gap_is_clipped_and_zero_for_short_history(spark, root):
    got = signals.output_gap(spark, root).toPandas()
    assert got["output_gap"].dropna().between(-6, 6).all()
    quarters = got.dropna(subset=["gdp"]).groupby("entity_id")["month"].agg(lambda m: pd.to_datetime(m).dt.to_period("Q").nunique())
    short = got[got["entity_id"].isin(quarters[quarters < 16].index)]
    assert len(short) and (short["output_gap"] == 0).all()


def test_logistic_fit_is_the_penalised_optimum(spark, root):
    rows = recession.labelled_rows(spark, root)
    params = recession.fit_logistic(rows).toPandas().set_index("feature")
    pdf = rows.toPandas()
    x = pdf[recession.FEATURES].to_numpy(float)
    y = pdf["label"].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    z = (x - mu) / sd
    n, pos = len(y), y.sum()
    s = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    w = params.loc[recession.FEATURES, "coefficient"].to_numpy()
    b = params.loc["(intercept)", "coefficient"]
    p = 1 / (1 + np.exp(-(b + z @ w)))
    grad_w = w + recession.C * z.T @ (s * (p - y))
    grad_b = recession.C * np.sum(s * (p - y))
    scale = recession.C * np.abs(s).sum()
    assert np.abs(grad_w).max() / scale < 1e-5
    assert abs(grad_b) / scale < 1e-5
    assert np.allclose(params.loc[recession.FEATURES, "mean"], mu)


def test_variance_inflation_matches_least_squares(spark, root):
    vif = recession.variance_inflation(spark, root).toPandas()
    full = recession.complete_rows(recession.recession_features(spark, root)).toPandas()
    for e, g in full.groupby("entity_id"):
        if len(g) < 13:
            continue
        x = g[recession.FEATURES].to_numpy(float)
        for i, f in enumerate(recession.FEATURES):
            got = vif[(vif.entity_id == e) & (vif.feature == f)].vif.iloc[0]
            total = (x[:, i] ** 2).sum()
            if total == 0:
                assert pd.isna(got)
                continue
            others = np.delete(x, i, 1)
            beta = np.linalg.lstsq(others, x[:, i], rcond=None)[0]
            r2 = 1 - ((x[:, i] - others @ beta) ** 2).sum() / total
            assert got == pytest.approx(round(1 / (1 - r2), 2), abs=0.011)


def test_classifier_metrics_match_rank_statistic(spark):
    # Made-up scores with ties across classes.
    rows = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.4), (0, 0.4), (1, 0.4), (0, 0.1), (1, 0.55)]
    df = spark.createDataFrame(rows, "label int, p double")
    got = recession.classifier_metrics(df, "x")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert got["auc"] == pytest.approx(auc)
    assert got["brier"] == pytest.approx(np.mean([(p - y) ** 2 for y, p in rows]))
    tp = sum(1 for y, p in rows if y == 1 and p >= 0.5)
    fp = sum(1 for y, p in rows if y == 0 and p >= 0.5)
    assert got["precision"] == pytest.approx(tp / (tp + fp))
    assert got["recall"] == pytest.approx(tp / len(pos))
    none = recession.classifier_metrics(df.where("label = 0"), "y")
    assert none["auc"] is None and none["n_positive"] == 0


def test_centred_variance_inflation_matches_regression_with_intercept(spark, root):
    vif = recession.variance_inflation(spark, root, center=True).toPandas()
    full = recession.complete_rows(recession.recession_features(spark, root)).toPandas()
    checked = 0
    for e, g in full.groupby("entity_id"):
        if len(g) < 13:
            continue
        x = g[recession.FEATURES].to_numpy(float)
        for i, f in enumerate(recession.FEATURES):
            got = vif[(vif.entity_id == e) & (vif.feature == f)].vif.iloc[0]
            xi = x[:, i] - x[:, i].mean()
            others = np.delete(x, i, 1)
            others = others - others.mean(0)
            tss = (xi ** 2).sum()
            if tss == 0:
                assert pd.isna(got)
                continue
            beta = np.linalg.lstsq(others, xi, rcond=None)[0]
            r2 = 1 - ((xi - others @ beta) ** 2).sum() / tss
            if r2 > 1 - 1e-8:
                continue
            assert got == pytest.approx(round(1 / (1 - r2), 2), abs=0.02, rel=1e-6)
            checked += 1
    assert checked > 0
