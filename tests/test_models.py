"""Model steps: exact least squares against numpy, and the laws of the other models."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest

from fathom.operators import grouped_kmeans, models
from fathom.operators.grouped_kmeans import fit_kmeans, nearest_centre


def _design(pdf: pd.DataFrame, numeric, cats, levels=None):
    cols = [np.ones(len(pdf))] + [pdf[c].astype(float).to_numpy() for c in numeric]
    for c in cats:
        for lv in (levels or {}).get(c, sorted(pdf[c].unique())):
            cols.append((pdf[c] == lv).astype(float).to_numpy())
    return np.column_stack(cols)


def _fitted(pdf, target, numeric, cats):
    """Least-squares fitted values by SVD on the column-normalized design."""
    x = _design(pdf, numeric, cats)
    norms = np.linalg.norm(x, axis=0)
    x = x / np.where(norms > 0, norms, 1.0)
    beta, *_ = np.linalg.lstsq(x, pdf[target].to_numpy(), rcond=None)
    return x @ beta


def test_least_squares_with_collinear_indicators(spark):
    # a small made-up table: c2 is nested in c1, so indicators are collinear
    rng = np.random.default_rng(1)
    n = 300
    c1 = rng.choice(["a", "b", "c"], n)
    c2 = np.where(c1 == "a", "p", rng.choice(["q", "r"], n))
    x1 = rng.normal(size=n) * 1e3 + 1.7e9
    x2 = 2 * x1 + 5  # exactly collinear numeric
    y = 3 + 0.001 * x1 + (c1 == "b") * 2 + rng.normal(size=n)
    pdf = pd.DataFrame({"id": range(n), "c1": c1, "c2": c2, "x1": x1, "x2": x2, "y": y})
    df = spark.createDataFrame(pdf)
    got = models.regress(df, "y", "linear regression", exclude=["id"]).predictions.toPandas().sort_values("id")
    want = _fitted(pdf, "y", ["x1", "x2"], ["c1", "c2"])
    np.testing.assert_allclose(got["prediction"].to_numpy(), want, rtol=1e-7, atol=1e-6)


def test_one_row_group_predicts_itself(spark):
    pdf = pd.DataFrame({"g": ["a", "b", "b", "b"], "x": [1.0, 1.0, 2.0, 3.0], "y": [7.0, 1.0, 2.0, 4.0]})
    df = spark.createDataFrame(pdf)
    out = models.regress(df, "y", "linear regression", group_col="g").predictions.toPandas()
    assert out.loc[out.g == "a", "prediction"].iloc[0] == pytest.approx(7.0)
    b = pdf[pdf.g == "b"]
    want = _fitted(b, "y", ["x"], [])
    np.testing.assert_allclose(out[out.g == "b"].sort_values("x")["prediction"], want, atol=1e-9)


def test_unseen_level_contributes_nothing(spark):
    train = spark.createDataFrame(pd.DataFrame({"c": ["a", "a", "b", "b"], "y": [1.0, 1.2, 3.0, 3.2]}))
    score = spark.createDataFrame(pd.DataFrame({"c": ["a", "z"], "y": [0.0, 0.0]}))
    res = models.regress(score, "y", "linear regression", train=train)
    out = {r.c: r.prediction for r in res.predictions.collect()}
    assert out["a"] == pytest.approx(1.1)
    assert out["z"] == pytest.approx(2.1)  # intercept only: the mean of the level effects


def test_losses_of_collinear_columns_and_of_no_rows(spark):
    # made up: x2 repeats x1 in other units, so neither is missed alone; c is the only category
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"x1": rng.normal(size=200), "c": rng.choice(["a", "b"], 200)})
    pdf["x2"], pdf["y"] = pdf["x1"] * 1000 + 3, pdf["x1"] + (pdf["c"] == "a") * 5 + rng.normal(size=200)
    df = spark.createDataFrame(pdf)
    got = {r.column_name: r for r in models.feature_losses(df, "y").collect()}
    assert got["x1"].rmse_without == pytest.approx(got["x1"].rmse) == pytest.approx(got["x2"].rmse_without)
    assert got["c"].rmse_without > 2 * got["c"].rmse
    assert models.feature_losses(df.limit(0), "y").count() == 0


def test_least_squares_with_thousands_of_levels(spark):
    # made-up vessels with effects of their own; half of them have a single row
    rng = np.random.default_rng(4)
    vessel = np.concatenate([np.arange(1500), rng.integers(0, 750, 4000)])
    site = rng.choice(["n", "s", "w"], len(vessel))
    x = rng.normal(size=len(vessel)) + vessel % 3
    y = rng.normal(size=1500)[vessel] * 5 + 2 * x + (site == "s") * 3 + rng.normal(size=len(vessel)) * 0.1
    pdf = pd.DataFrame({"id": range(len(vessel)), "vessel": vessel.astype(str), "site": site, "x": x, "y": y})
    got = models.regress(spark.createDataFrame(pdf), "y", exclude=["id"]).predictions.toPandas().sort_values("id")
    np.testing.assert_allclose(got["prediction"], _fitted(pdf, "y", ["x"], ["vessel", "site"]), atol=1e-7)


def test_kmeans_finds_separate_groups(spark):
    # made-up points around four corners
    rng = np.random.default_rng(3)
    group = rng.integers(0, 4, 400)
    pdf = pd.DataFrame({"kind": [f"k{g}" for g in group], "a": group // 2 * 50 + rng.normal(size=400),
                        "b": group % 2 * 50 + rng.normal(size=400)})
    out = models.cluster(spark.createDataFrame(pdf), "kind").predictions.toPandas()
    assert out.groupby("kind")["prediction"].nunique().tolist() == [1] * 4 and out["prediction"].nunique() == 4


def _lloyd(points, centres):
    """k-means in plain numpy, from given centres until nothing changes; the cost of the result."""
    for _ in range(100):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c]
                            for c in range(len(centres))])
    return ((points - centres[nearest]) ** 2).sum()


def test_kmeans_of_many_datasets_at_once(spark):
    # made-up datasets: four far groups of points, one row only, copies of one point, and noise
    rng = np.random.default_rng(5)
    corner = rng.integers(0, 4, 3000)
    frames = {"corners": np.column_stack([corner // 2 * 50, corner % 2 * 50]) + rng.normal(size=(3000, 2)),
              "single": np.array([[3.0, 4.0]]), "copies": np.full((50, 2), 7.0), "noise": rng.normal(size=(400, 2))}
    pdf = pd.concat([pd.DataFrame(x, columns=["a", "b"]).assign(g=g) for g, x in frames.items()])
    df = spark.createDataFrame(pdf.sample(frac=1, random_state=1)).repartition(5)
    wanted = spark.createDataFrame([(g, k) for g in frames for k in (1, 4)] + [("no rows", 2)], "g string, k int")
    fitted = fit_kmeans(df, ["a", "b"], wanted, "g", passes=60)
    found = {(r.g, r.k): r for r in fitted.collect()}
    assert set(found) == {(g, k) for g in frames for k in (1, 4)}
    for (g, k), r in found.items():
        x, centres = frames[g], np.array(r.centres)
        assert r.n_rows == len(x) == sum(r.sizes)
        # the result is stable: going on from its centres changes nothing
        assert r.cost == pytest.approx(_lloyd(x, centres), rel=1e-3, abs=1e-6)
        if k == 1:
            np.testing.assert_allclose(centres[0], x.mean(axis=0), atol=1e-9)
    assert found["corners", 4].cost < 2.2 * 3000  # the variance within the corners
    assert len(found["single", 4].centres) == len(found["copies", 4].centres) == 1
    rows = df.join(fitted.filter("k = 4"), "g").select("g", "a", "b", nearest_centre(["a", "b"]).alias("c")).toPandas()
    corners = rows[rows.g == "corners"]
    assert corners.groupby([corners.a > 25, corners.b > 25])["c"].nunique().tolist() == [1] * 4


def test_small_datasets_take_no_passes_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(grouped_kmeans, "_passes", None)  # fails if it is called
    points = np.random.default_rng(8).normal(size=(300, 2))
    df = spark.createDataFrame(pd.DataFrame(points, columns=["a", "b"]).assign(g=[f"g{i % 20}" for i in range(300)]))
    wanted = spark.createDataFrame([(f"g{i}", 3) for i in range(20)], "g string, k int")
    found = {r.g: r for r in fit_kmeans(df, ["a", "b"], wanted, "g").collect()}
    assert len(found) == 20
    for i in range(20):
        r = found[f"g{i}"]
        assert sum(r.sizes) == r.n_rows == 15 and r.cost == pytest.approx(_lloyd(points[i::20], np.array(r.centres)))
