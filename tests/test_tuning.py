"""Cross-validation and prediction intervals against separate fits."""

from __future__ import annotations

import math
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.functions.channels import model_feature_names
from fleetcast.operators.ridge import prediction
from fleetcast.operators.scaling import column_moments
from fleetcast.plans import modeling, tuning


def _separate_fits(frame, window, l2, folds):
    """Per engine: its true and predicted remaining life, by a dense fit for every fold."""
    x = frame[model_feature_names(window)].fillna(0.0).to_numpy()
    y, unit = frame["rul"].to_numpy(float), frame["unit"].to_numpy()
    fold = {u: k % folds for k, u in enumerate(sorted(set(unit)))}
    own = np.array([fold[u] for u in unit])
    out = {}
    for f in sorted(set(own)):
        a, b = x[own != f], y[own != f]
        std = np.where(a.std(0) > 1e-12, a.std(0), 1.0)
        z = np.where(a.std(0) > 1e-12, (a - a.mean(0)) / std, 0.0)
        coef = np.linalg.solve(z.T @ z + l2 * np.eye(z.shape[1]), z.T @ (b - b.mean()))
        for u in sorted(set(unit[own == f])):
            rows = unit == u
            out[u] = y[rows], (x[rows] - a.mean(0)) / std @ coef + b.mean()
    return out


def test_moments_of_groups_equal_numpy(spark):
    rows = [("a", 9046.19, float(k), None) for k in range(7)] + [(None, 0.1, None if k % 2 else k * 1e6, 1.0) for k in range(5)]
    data = spark.createDataFrame(rows, "g string, x double, y double, z double").repartition(4)
    got = {(r["g"], r["position"]): r for r in column_moments(data, [F.col("x"), F.col("y"), F.col("z")], ["g"]).collect()}
    assert len(got) == 6
    for (group, at), r in got.items():
        values = [row[at + 1] for row in rows if row[0] == group and row[at + 1] is not None]
        assert r["n"] == len(values) and r["lowest"] == min(values, default=None)
        assert (r["mean"], r["std"]) == ((pytest.approx(np.mean(values)), pytest.approx(np.std(values), abs=1e-9)) if values else (None, None))
    assert got["a", 0]["std"] == 0 and got["a", 0]["mean"] == 9046.19  # exactly, for a constant column


def test_tuning_equals_separate_fits(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="fleetcast-tune-")
    got = tuning.tune_ridge_model(spark, sf_tiny, l2=(1.0, 30.0), windows=(3, 5), folds=3, out_dir=f"{out}/run").collect()
    expected = {}
    for window in (3, 5):
        frame = modeling.fleet_training_frame(spark, sf_tiny, window=window).toPandas()
        for l2 in (1.0, 30.0):
            fits = _separate_fits(frame, window, l2, 3).values()
            expected[l2, window] = statistics.median(math.sqrt(np.mean((p - y) ** 2)) for y, p in fits)
    assert {(r["l2"], r["rolling_window"]): r["median_rmse"] for r in got} == pytest.approx(expected, rel=1e-6)
    best = [(r["l2"], r["rolling_window"]) for r in got if r["best"]]
    assert best == [min(expected, key=expected.get)]
    stored = spark.read.parquet(f"{out}/run/model").orderBy("position").toPandas()
    direct = modeling.fleet_train_model(spark, sf_tiny, l2=best[0][0], window=best[0][1]).toPandas()
    assert stored["feature"].tolist() == direct["feature"].tolist()
    assert np.allclose(stored["coef"], direct["coef"], atol=1e-6 * direct["coef"].abs().max())
    assert np.allclose(stored[["x_mean", "x_std", "intercept"]], direct[["x_mean", "x_std", "intercept"]])


def test_intervals_hold_for_a_share_of_engines(spark, sf_tiny):
    frame = modeling.fleet_training_frame(spark, sf_tiny).toPandas()
    distances = [sorted(abs(p - y)) for y, p in _separate_fits(frame, 5, 10.0, 5).values()]
    for coverage in (0.5, 0.99):
        errors = sorted(d[math.ceil(round(len(d) * coverage, 9)) - 1] for d in distances)
        k = math.ceil(round((len(errors) + 1) * coverage, 9))
        rows = tuning.rul_prediction_intervals(spark, sf_tiny, coverage=coverage).collect()
        assert rows and all((r["lower"] is None) == (k > len(errors)) for r in rows)
        if k <= len(errors):
            half = errors[k - 1]
            assert all(r["upper"] - r["pred_rul"] == pytest.approx(half) == r["pred_rul"] - r["lower"] for r in rows)
    with pytest.raises(ValueError):
        tuning.rul_prediction_intervals(spark, sf_tiny, coverage=1.0)
    with pytest.raises(ValueError):
        tuning.tune_ridge_model(spark, sf_tiny, subset="none")


def test_group_median(spark):
    from fleetcast.operators.blocks import group_median

    values = {"a": [3.0, 1.0, 2.0], "b": [5.0, 5.0, 1.0, 9.0], "c": [7.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r["k"]: (r["n"], r["m"]) for r in group_median(rows, ["k"], "v", "m").collect()}
    assert got == {k: (len(v), statistics.median(v)) for k, v in values.items()}
    assert group_median(rows.where(F.lit(False)), ["k"], "v", "m").count() == 0
