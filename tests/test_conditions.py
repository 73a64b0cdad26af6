"""Operating conditions, correlated drift and wear onset against plain computations."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcast.functions.channels import SENSORS, SETTINGS
from fleetcast.operators.blocks import BLOCK
from fleetcast.operators.conditions import Conditions, find_conditions, with_condition
from fleetcast.operators.onset import change_points
from fleetcast.plans import conditions
from fleetcast.sources.feed import latest_readings, read_feed

SCHEMA = "subset string, id long, " + ", ".join(f"{c} double" for c in SETTINGS)


def test_separated_conditions_are_found_in_any_order(spark):
    r = random.Random(1)
    centres = [(0.0, 0.0, 100.0), (10.0, 0.25, 100.0), (20.0, 0.7, 100.0), (25.0, 0.62, 60.0), (35.0, 0.84, 100.0), (42.0, 0.84, 100.0)]
    rows = [("A", k % 6, *(v + r.uniform(-0.004, 0.004) for v in centres[k % 6])) for k in range(300)]
    rows += [("A", 0, 0.0, 0.0, 100.0)] * 500  # one condition holds most readings
    rows += [("B", 0, 1.0, 1.0, 1.0)] * 5 + [("A", -1, None, 0.0, 100.0), ("C", -1, 0.0, 0.0, 100.0)]
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        readings = spark.createDataFrame(rows, SCHEMA).repartition(seed * 3)
        found = find_conditions(readings, {"A": 6, "B": 3, "D": 2})
        assert len(found.means["A"]) == 6 and found.means["B"] == [(1.0, 1.0, 1.0)]
        placed = with_condition(readings, found).select("id", "condition").distinct().collect()
        assert {tuple(x) for x in placed} == {*((k, k + 1) for k in range(6)), (-1, None)}


def test_condition_is_measured_once_and_without_a_join(spark):
    readings = spark.createDataFrame([("A", 1.0, 2.0, 3.0), ("A", 9.0, 2.0, 3.0), ("B", 1.0, 2.0, 3.0), ("A", None, 2.0, 3.0)], ["subset", *SETTINGS])
    centres = {"A": [(1.0, 2.0, 3.0), (8.0, 2.0, 3.0)]}
    placed = with_condition(readings, Conditions({"A": (1.0, 1.0, 1.0)}, centres, centres))
    assert [r["condition"] for r in placed.collect()] == [1, 2, None, None]
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan


def test_own_mean_is_nearest_without_clear_groups(spark):
    r = np.random.default_rng(3)
    points = r.normal(size=(600, 3)) * [1, 5, 0.1]
    readings = spark.createDataFrame([("A", i, *p) for i, p in enumerate(points.tolist())], SCHEMA)
    placed = with_condition(readings, find_conditions(readings, {"A": 4})).orderBy("id").toPandas()
    scaled, own = points / points.std(0), placed["condition"].to_numpy() - 1
    means = np.array([scaled[own == k].mean(0) for k in range(4)])
    distances = np.linalg.norm(scaled[:, None] - means, axis=2)
    assert (distances[np.arange(600), own] <= 1.01 * distances.min(1) + 1e-12).all()


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_sensors_and_drift_equal_plain_computations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="fleetcast-conditions-")
    key = ["subset", "split", "unit", "cycle"]
    got = conditions.condition_normalized_readings(spark, data_dir, f"{out}/n").toPandas().set_index(key).sort_index()
    plain = latest_readings(read_feed(spark, data_dir)).toPandas().set_index(key).sort_index()
    assert got.index.equals(plain.index)
    assert (got["condition"].isna() == plain[SETTINGS].isna().any(axis=1)).all()
    group = [plain.index.get_level_values("subset"), got["condition"]]
    train = plain.index.get_level_values("split") == "train"
    stats = plain[SENSORS].where(pd.Series(train, index=plain.index)).groupby(group)
    mean, std = stats.transform("mean"), stats.transform("std", ddof=0)
    expected = (plain[SENSORS] - mean) / std.where(std > 1e-12, 1.0)
    assert np.allclose(got[SENSORS], expected, rtol=1e-6, atol=1e-7, equal_nan=True)
    stored = spark.read.parquet(f"{out}/n/conditions")
    assert stored.groupBy("subset").agg(F.count_distinct("condition").alias("n")).where("subset = 'FD002'").first()["n"] == 6

    drift = conditions.correlated_drift(spark, data_dir).toPandas().set_index(key).sort_index()["drift"]
    early = got.index.get_level_values("cycle") <= 5
    start = got[SENSORS].where(pd.Series(early, index=got.index)).groupby(level=[0, 1, 2]).transform("mean")
    delta = got[SENSORS] - start
    for subset in ("FD001", "FD002"):
        own = delta.index.get_level_values("subset") == subset
        healthy = delta[own & early & train].dropna()
        inverse = np.linalg.pinv(np.cov(healthy.T, bias=True), rcond=1e-12, hermitian=True)
        x = delta[own].to_numpy()
        assert np.allclose(drift[own], np.sqrt(np.einsum("ij,jk,ik->i", x, inverse, x)), rtol=1e-5, atol=1e-6, equal_nan=True)


def test_later_steps_find_conditions_stored_in_blocks(spark, sf_tiny):
    readings = conditions.normalized_readings(spark, sf_tiny, tempfile.mkdtemp(prefix="fleetcast-conditions-") + "/n")
    blocks = readings.groupBy("subset", "split", "unit", BLOCK).agg(F.max("s02"))
    plan = blocks._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "hashpartitioning" not in plan


def test_change_points_equal_brute_force(spark):
    r = random.Random(5)
    series = {
        "worked": [1.0, 2.0, 9.0, 8.0], "flat": [1.0] * 6, "one": [3.0], "none": [None, None], "falls": [5.0, 4.0, 1.0],
        "long": [None if k % 9 == 4 else r.randint(0, 3) + 2.0 * (k > 40) for k in range(80)],
    }
    rows = [(name, 3 * k + 1, v) for name, values in series.items() for k, v in enumerate(values)]
    got = {x["name"]: x for x in change_points(spark.createDataFrame(rows, "name string, cycle long, v double"), ["name"], "cycle", "v", 7).collect()}
    for name, values in series.items():
        kept = [(3 * k + 1, v) for k, v in enumerate(values) if v is not None]
        ranks = [sum(w < v for _, w in kept) + (sum(w == v for _, w in kept) + 1) / 2 for _, v in kept]
        deficits = [t * (len(kept) + 1) / 2 - sum(ranks[:t]) for t in range(1, len(kept))]
        most = max(deficits, default=0)
        expected = (len(kept), most, kept[deficits.index(most) + 1][0]) if most > 0 else (len(kept), 0, None)
        assert (got[name]["n"], got[name]["deficit"], got[name]["onset"]) == expected
    assert got["worked"]["deficit"] == 2 and got["worked"]["onset"] == 7


def test_series_within_a_block_need_few_shuffles(spark):
    rows = spark.createDataFrame([("a", k, float(k > 5)) for k in range(9)], "name string, cycle long, v double")
    found = change_points(rows, ["name"], "cycle", "v")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 4
    assert [tuple(r) for r in found.collect()] == [("a", 9, 9.0, 6)]


def test_every_engine_has_an_onset_row(spark, sf_tiny):
    found = conditions.wear_onset(spark, sf_tiny).toPandas()
    assert len(found) == read_feed(spark, sf_tiny).select("subset", "split", "unit").distinct().count()
    assert found["p_value"].between(0, 1).all() and found.loc[found["onset_cycle"].isna(), "p_value"].eq(1.0).all()
