"""Rolling features, scaling, ridge training and scoring."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, model_feature_names
from fleetcast.operators.ridge import RidgeModel, fit_ridge, prediction
from fleetcast.operators.rolling import add_rolling_features, frame_statistics
from fleetcast.plans import modeling, reference_sql
from fleetcast.sources.feed import latest_blocked
from fleetcast.sources.modeltable import to_model
from fleetcast.sources.tables import bucketed_table
from tests.conftest import assert_same_rows

KEY = ["subset", "split", "unit", "cycle"]


def test_rolling_matches_per_engine_window_with_tiny_blocks(spark):
    """Blocks of 3 cycles force the boundary repair on almost every row."""
    rows = []
    for unit, cycles in ((1, [1, 2, 3, 5, 6, 9, 10, 11, 12, 20, 21]), (2, [4]), (3, [7, 8])):
        for c in cycles:
            v = None if (unit, c) == (1, 6) else float(c * c % 7)
            rows.append(("FD001", "train", unit, c, v))
    df = spark.createDataFrame(rows, "subset string, split string, unit long, cycle long, s01 double")
    got = add_rolling_features(df, 4, channels=["s01"], block_cycles=3).orderBy("unit", "cycle").collect()
    by_unit: dict[int, list] = {}
    for r in rows:
        by_unit.setdefault(r[2], []).append(r[4])
    expected = []
    for unit in sorted(by_unit):
        vals = by_unit[unit]
        for i in range(len(vals)):
            frame = [v for v in vals[max(0, i - 3): i + 1] if v is not None]
            expected.append((np.mean(frame) if frame else None, float(np.std(frame)) if frame else 0.0))
    assert len(got) == len(expected)
    for r, (mean, std) in zip(got, expected):
        assert (r["s01_roll_mean_4"] is None) == (mean is None)
        if mean is not None:
            assert r["s01_roll_mean_4"] == pytest.approx(mean, rel=1e-12)
        assert r["s01_roll_std_4"] == pytest.approx(std, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("stored", [False, True])
def test_rolling_with_positions_from_deduplicated_readings(spark, stored):
    """Block positions taken from the deduplication give the per-engine window.

    ``stored`` reads the readings back from a bucketed table and evaluates
    the block lanes in place.

    The feed has replays and a correction, gaps, a NULL reading and an engine
    shorter than the window; blocks of 2 cycles put almost every row on an edge.
    """
    base = dt.datetime(2026, 1, 1)
    rows = []
    for unit, cycles in ((1, [1, 2, 3, 4, 6, 7, 8, 11, 12, 13, 14]), (2, [5, 9]), (3, [2])):
        for c in cycles:
            v = None if (unit, c) == (1, 7) else float((c * 5 + unit) % 11)
            rows.append(("FD002", "train", unit, c, v, base + dt.timedelta(minutes=c)))
    rows.append(("FD002", "train", 1, 3, float((3 * 5 + 1) % 11), base + dt.timedelta(days=1)))
    rows.append(("FD002", "train", 1, 8, 42.0, base + dt.timedelta(days=2)))
    rows.append(("FD002", "train", 1, 8, 42.0, base + dt.timedelta(days=2)))
    feed = spark.createDataFrame(
        rows, "subset string, split string, unit long, cycle long, s01 double, ingested_at timestamp"
    )
    curated = latest_blocked(feed, block_cycles=2, positions=True, partitions=4 if stored else None)
    if stored:
        curated = bucketed_table(spark, curated, ["subset", "split", "unit", "_blk"], 4, "rolling_test")
    got = (
        add_rolling_features(curated, 3, channels=["s01"], block_cycles=2, laid_out=stored)
        .orderBy("unit", "cycle")
        .collect()
    )
    assert "_pos" not in got[0].asDict() and "_rest" not in got[0].asDict()
    current: dict[tuple[int, int], float | None] = {}
    for r in sorted(rows, key=lambda r: r[5]):
        current[(r[2], r[3])] = r[4]
    expected = []
    for unit in sorted({u for u, _ in current}):
        vals = [current[(u, c)] for u, c in sorted(current) if u == unit]
        for i in range(len(vals)):
            frame = [v for v in vals[max(0, i - 2): i + 1] if v is not None]
            expected.append((np.mean(frame) if frame else None, float(np.std(frame)) if frame else 0.0))
    assert len(got) == len(expected)
    for r, (mean, std) in zip(got, expected):
        assert (r["s01_roll_mean_3"] is None) == (mean is None)
        if mean is not None:
            assert r["s01_roll_mean_3"] == pytest.approx(mean, rel=1e-12)
        assert r["s01_roll_std_3"] == pytest.approx(std, rel=1e-9, abs=1e-12)


def test_frames_start_with_their_lane_and_skip_missing_values():
    values = np.array([[0.0, 0.0, 0.1, 0.1, 0.1, 5.0, np.nan, 7.0]])
    known = np.array([[False, False, True, True, True, True, False, True]])
    count, mean, std = frame_statistics(values, known, np.array([1, 2, 3, 1, 2, 3]), 3)
    assert count.tolist() == [[1, 2, 3, 1, 1, 2]]
    assert np.allclose(mean, [[0.1, 0.1, 0.1, 5, 5, 6]])
    assert std.tolist() == [[0, 0, 0, 0, 0, 1]]  # exactly 0 for equal values


def test_rolling_rejects_window_one(spark):
    df = spark.createDataFrame([("a", "train", 1, 1, 1.0)], "subset string, split string, unit long, cycle long, s01 double")
    with pytest.raises(ValueError):
        add_rolling_features(df, 1, channels=["s01"])


def test_ridge_small_example(spark):
    df = spark.createDataFrame([(1.0, 5.0, 10.0), (3.0, 5.0, 0.0)], "a double, b double, rul double")
    model = fit_ridge(df, ["a", "b"], "rul", l2=2.0)
    assert model.x_mean.tolist() == [2.0, 5.0]
    assert model.x_std.tolist() == [1.0, 1.0]
    assert model.coef.tolist() == pytest.approx([-2.5, 0.0])
    assert model.intercept == 5.0
    scored = spark.createDataFrame([(1.0,), (3.0,), (9.0,), (None,)], "a double").withColumn("b", F.lit(5.0))
    preds = [r[0] for r in scored.select(prediction(model, scored)).collect()]
    assert preds == pytest.approx([7.5, 2.5, -12.5, 10.0])


def test_ridge_rejects_negative_penalty(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, rul double")
    with pytest.raises(ValueError):
        fit_ridge(df, ["a"], "rul", l2=-1.0)


def test_fleet_model_matches_numpy(spark, sf_small):
    """All 72 coefficients against a dense NumPy solve of the same objective."""
    window, l2 = 5, 10.0
    frame = modeling.fleet_training_frame(spark, sf_small, "FD001", window)
    model = to_model(modeling.fleet_train_model(spark, sf_small, "FD001", l2, window))
    names = model_feature_names(window)
    pdf = frame.select(*names, "rul").toPandas()
    x = pdf[names].astype(float).fillna(0.0).to_numpy()
    y = pdf["rul"].astype(float).to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0)
    varying = std > 1e-12
    z = (x[:, varying] - mean[varying]) / std[varying]
    w = np.linalg.solve(z.T @ z + l2 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    coef = np.zeros(len(names))
    coef[varying] = w
    assert model.features == names
    assert model.intercept == pytest.approx(y.mean(), rel=1e-12)
    assert np.allclose(model.x_mean, mean, rtol=1e-9, atol=1e-12)
    assert np.allclose(model.x_std, np.where(varying, std, 1.0), rtol=1e-9)
    assert np.max(np.abs(model.coef - coef)) <= 1e-6 * np.max(np.abs(coef))


def test_text_model_and_train_and_score(spark, sf_tiny):
    model = to_model(modeling.train_model(spark, sf_tiny, "FD001", 10.0, 5))
    assert len(model.features) == 72 and model.rolling_window == 5
    preds = modeling.train_and_score(spark, sf_tiny)
    assert preds.columns == ["subset", "split", "unit", "cycle", "pred_rul"]
    assert preds.filter(F.col("split") != "test").count() == 0


def test_holdout_is_exact_and_stable(spark, sf_small, odd_dir):
    engines = modeling.holdout_units(spark, sf_small).collect()
    again = modeling.holdout_units(spark, sf_small).collect()
    assert sorted(engines) == sorted(again)
    n = spark.read.parquet(f"{sf_small}/cycle_readings.parquet").filter("subset = 'FD001' AND split = 'train'").select("unit").distinct().count()
    assert len(engines) == max(1, round(n * 0.2))
    # duplicates and row order in the odd copy must not change the choice for the same engine set
    sides = modeling.unit_split(spark, sf_small)
    per_engine = sides.groupBy("unit").agg(F.count_distinct("side").alias("k")).filter("k > 1").count()
    assert per_engine == 0
    assert sides.filter("side = 'validation'").select("unit").distinct().count() == len(engines)
    with pytest.raises(ValueError):
        modeling.holdout_units(spark, sf_small, val_fraction=1.0)


def test_holdout_sizes():
    from fleetcast.operators.split import holdout_size

    assert [holdout_size(50, 0.2), holdout_size(5, 0.5), holdout_size(7, 0.5), holdout_size(1, 0.2)] == [10, 2, 4, 1]


def test_holdout_evaluation_and_standardize(spark, sf_small):
    preds = modeling.holdout_evaluation(spark, sf_small)
    held = {r["unit"] for r in modeling.holdout_units(spark, sf_small).collect()}
    assert {r["unit"] for r in preds.select("unit").distinct().collect()} == held
    scaled = modeling.split_standardize(spark, sf_small)
    assert {r["unit"] for r in scaled.select("unit").distinct().collect()} == held
    assert scaled.columns == ["subset", "unit", "cycle", *CHANNELS]


def test_holdout_metrics_match_predictions(spark, sf_small):
    preds = modeling.holdout_evaluation(spark, sf_small).toPandas()
    got = modeling.holdout_metrics(spark, sf_small).collect()
    assert len(got) == 1
    m = got[0]
    err = preds["pred_rul"] - preds["rul"]
    assert m["subset"] == "FD001"
    assert m["rows"] == len(preds)
    assert m["engines"] == preds["unit"].nunique()
    assert m["rmse"] == pytest.approx(float(np.sqrt((err * err).mean())), rel=1e-6)
    assert m["mae"] == pytest.approx(float(err.abs().mean()), rel=1e-6)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_engine_forecast_is_latest_prediction(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = modeling.fleet_batch_score(spark, data_dir, model_id=1001, split="test").toPandas()
    last = scored.sort_values("cycle").groupby(["subset", "split", "unit"], as_index=False).tail(1)
    got = modeling.engine_rul_forecast(spark, data_dir, model_id=1001).toPandas()
    assert list(got.columns) == ["model_id", "subset", "split", "unit", "cycle", "pred_rul", "due"]
    assert (got["model_id"] == 1001).all()
    expected = last.assign(model_id=1001, due=last["pred_rul"] <= 30)[list(got.columns)]
    assert_same_rows(got, expected.reset_index(drop=True), ["subset", "split", "unit"], rel=1e-9, abs_tol=1e-9)


def test_model_validation(spark, sf_tiny):
    with pytest.raises(ValueError):
        modeling.load_model(spark, sf_tiny, model_id=42)
    from fleetcast.sources.modeltable import validate_model

    bad = spark.createDataFrame(
        [(0, "a", 1.0, 0.0, 1.0, 1.0, 1.0, 5), (2, "b", 1.0, 0.0, 0.0, 1.0, 1.0, 5)],
        "position int, feature string, coef double, x_mean double, x_std double, intercept double, l2 double, rolling_window int",
    )
    with pytest.raises(ValueError, match="positions"):
        validate_model(bad)


def test_prediction_requires_features(spark):
    model = RidgeModel(["a"], np.array([1.0]), np.array([0.0]), np.array([1.0]), 0.0, 1.0, 5)
    with pytest.raises(ValueError):
        prediction(model, spark.createDataFrame([(1.0,)], "b double"))


def test_readings_get_the_newest_model_of_their_time(spark, sf_tiny):
    models = spark.read.parquet(f"{sf_tiny}/deployed_models.parquet").select("model_id", "trained_at").distinct().toPandas()
    got = modeling.score_with_model_in_force(spark, sf_tiny).toPandas()
    key = ["subset", "split", "unit", "cycle"]
    known = [modeling.fleet_batch_score(spark, sf_tiny, int(i), "test").toPandas().assign(model_id=i) for i in models["model_id"]]
    known = pd.concat(known).set_index([*key, "model_id"])["pred_rul"]
    assert not got.duplicated(key).any() and got["model_id"].nunique() > 1
    for r in got.itertuples():
        before = models[models["trained_at"] <= r.ingested_at].sort_values(["trained_at", "model_id"])
        if before.empty:
            assert pd.isna(r.model_id) and pd.isna(r.pred_rul)
        else:
            assert r.model_id == before["model_id"].iloc[-1]
            if r.split == "test":
                assert r.pred_rul == pytest.approx(known[r.subset, r.split, r.unit, r.cycle, r.model_id], rel=1e-9)
