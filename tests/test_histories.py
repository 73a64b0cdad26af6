"""Sensor histories, the search for similar ones and learned failure risk against plain computations."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pandas as pd
import pytest

from fleetcast.functions.channels import SENSORS
from fleetcast.operators import nearest
from fleetcast.operators.histories import with_histories
from fleetcast.plans.conditions import condition_normalized_readings
from fleetcast.plans.histories import similar_history_rul
from fleetcast.plans.modeling import fleet_training_frame, rolling_features


def plain_history(rows: np.ndarray) -> np.ndarray:
    """Medians of the last 10 rows, of the 10 before and of the 10 before those."""
    parts = [pd.DataFrame(rows[len(rows) - 10 * k - 10 : len(rows) - 10 * k]).median().fillna(0.0) for k in range(3)]
    return np.concatenate(parts)


def test_histories_of_long_series_with_gaps(spark):
    r = random.Random(2)
    series = {"long": 333, "just": 30, "short": 29}
    rows = [(name, 7 * k + k % 3, r.choice([None, r.random()]), None if k < 60 else r.random()) for name, n in series.items() for k in range(n)]
    readings = spark.createDataFrame(r.sample(rows, len(rows)), "name string, cycle long, a double, b double")
    found = with_histories(readings, ["a", "b"], ["name"], stretch=41).toPandas()
    assert found.groupby("name").size().to_dict() == {"long": 304, "just": 1}
    table = pd.DataFrame(rows, columns=["name", "cycle", "a", "b"])
    for name, cycle, history in found[["name", "cycle", "history"]].itertuples(index=False):
        own = table[(table["name"] == name) & (table["cycle"] <= cycle)][["a", "b"]].to_numpy(dtype=float)
        assert np.allclose(history, plain_history(own))
    assert with_histories(readings.limit(0), ["a", "b"], ["name"]).count() == 0


def test_nearest_series_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    r = np.random.default_rng(4)
    sizes = {"A": 600, "B": 70, "same": 200}
    points = {g: np.zeros((n, 3)) if g == "same" else r.normal(size=(n, 3)) * [9, 1, 1] for g, n in sizes.items()}
    rows = [(g, i % 23, i, p) for g, own in points.items() for i, p in enumerate(own.tolist())]
    vectors = spark.createDataFrame(rows, "group string, series long, at long, vector array<double>")
    asked = [(g, i, (r.normal(size=3) * [12, 1, 1]).tolist()) for g in (*sizes, "none") for i in range(20)]
    queries = spark.createDataFrame(asked, "group string, query long, vector array<double>")
    found = nearest.nearest_series(vectors, queries, 5, tempfile.mkdtemp(prefix="fleetcast-nearest-")).toPandas()
    assert len(found) == 3 * 20 * 5
    for g, i, q in asked[:60]:
        distances = pd.Series(np.linalg.norm(points[g] - q, axis=1)).groupby(np.arange(sizes[g]) % 23).min()
        own = found[(found["group"] == g) & (found["query"] == i)].sort_values("match_rank")
        assert np.allclose(own["distance"], distances.nsmallest(5)) and own["series"].is_unique
        assert np.allclose(own["distance"], np.linalg.norm(points[g][own["at"]] - q, axis=1))
        if g != "same":
            assert own["series"].tolist() == distances.nsmallest(5).index.tolist()
    empty = nearest.nearest_series(vectors.limit(0), queries, 5, tempfile.mkdtemp(prefix="fleetcast-nearest-"))
    assert empty.count() == 0


def test_a_task_returns_only_the_nearest_series(monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_TILE", 50)
    monkeypatch.setattr(nearest, "QUERY_TILE", 6)
    monkeypatch.setattr(nearest, "MEASURED", 30)
    r = np.random.default_rng(6)
    x, q = 1000 + r.normal(size=(700, 4)) * [9, 1, 1, 1], 1000 + r.normal(size=(20, 4)) * [12, 1, 1, 1]
    x[300:400] = x[0]  # many copies
    series, at = np.where(np.arange(700) < 200, 0, np.arange(700) % 31), np.arange(700)
    distances = np.linalg.norm(x - q[:, None], axis=2)
    for reach in (np.inf, 5.0):
        found = nearest.closest_rows(x, series, at, x[:, 0], q, q[:, 0], np.full(20, reach), 3)
        for i in range(20):
            want = pd.Series(distances[i]).groupby(series).min()
            want = want[want <= reach].sort_values(kind="stable")[:3]
            own = found[found["query"] == i]
            assert np.allclose(own["distance"], want) and np.allclose(distances[i][own["at"]], want)
            assert own["series"].tolist() == want.index.tolist()


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_similar_engines_equal_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = similar_history_rul(spark, data_dir).toPandas().sort_values(["subset", "unit", "match_rank"])
    readings = condition_normalized_readings(spark, data_dir).toPandas().sort_values("cycle")
    histories = {}
    for (subset, split, unit), own in readings.groupby(["subset", "split", "unit"]):
        rows, cycles = own[SENSORS].to_numpy(dtype=float), own["cycle"].to_numpy()
        ends = range(30, len(rows) + 1) if split == "train" else [len(rows)] * (len(rows) >= 30)
        histories[subset, split, unit] = [(plain_history(rows[:n]), cycles[n - 1], cycles[-1] - cycles[n - 1]) for n in ends]
    expected = []
    for (subset, split, unit), own in histories.items():
        if split == "test" and own:
            others = [(min((np.linalg.norm(h - own[0][0]), c, rul) for h, c, rul in theirs), u)
                      for (s, side, u), theirs in histories.items() if (s, side) == (subset, "train") and theirs]
            near = sorted(others)[:10]
            middle = np.median([n[2] for n, _ in near]) if near else None
            expected += [(subset, unit, own[0][1], k + 1, u, n[1], n[0], n[2], middle) for k, (n, u) in enumerate(near)]
    want = pd.DataFrame(expected, columns=got.columns).sort_values(["subset", "unit", "match_rank"])
    assert len(got) == len(want) > 0
    for c in got.columns:
        assert (got[c].to_numpy() == want[c].to_numpy()).all() if c in ("subset", "unit", "cycle", "match_rank", "match_unit") else np.allclose(got[c], want[c]), c
