"""Planning jobs: worked examples, laws of the results, and brute force."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime

import pytest

from fleetcast.functions.channels import CHANNELS
from fleetcast.plans import modeling, planning, reference_sql
from fleetcast.sources.modeltable import deployed_model_rows, to_model
from tests.conftest import assert_same_rows, duck_query


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_survival_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = planning.fleet_survival_curve(spark, data_dir).toPandas()
    assert_same_rows(actual, duck_query(data_dir, reference_sql("fleet_survival_curve")), ["subset", "cycle"])


@pytest.mark.parametrize("model_id", [1001, 2001])
def test_contributions_add_up_to_the_prediction(spark, sf_small, model_id):
    drivers = planning.prediction_drivers(spark, sf_small, model_id).toPandas()
    forecast = modeling.engine_rul_forecast(spark, sf_small, model_id).toPandas().set_index(["subset", "unit"])
    intercept = to_model(deployed_model_rows(spark, sf_small, model_id)).intercept
    assert len(drivers) == 24 * len(forecast)
    for key, own in drivers.groupby(["subset", "unit"]):
        assert intercept + own["contribution"].sum() == pytest.approx(own["pred_rul"].iloc[0])
        assert own["pred_rul"].iloc[0] == pytest.approx(forecast.loc[key, "pred_rul"], rel=1e-9)
        assert (own["cycle"] == forecast.loc[key, "cycle"]).all() and set(own["channel"]) == set(CHANNELS)
        ranked = own.assign(c=own["contribution"].round(6), at=own["channel"].map(CHANNELS.index)).sort_values(["c", "at"])
        assert ranked["driver_rank"].tolist() == list(range(1, 25))


def test_pull_in_times_equal_the_stated_minimum(spark):
    r = random.Random(3)
    for capacity, due in ((1, [2, 2, 5]), (1, [0] * 9), (3, [r.randint(0, 12) for _ in range(50)]), (2, [])):
        rows = spark.createDataFrame(list(enumerate(due)), "unit long, due_in long")
        got = {x["unit"]: x["pull_in"] for x in planning.pull_in_times(rows, capacity, ["unit"], lane_block=4).collect()}
        order = sorted(range(len(due)), key=lambda k: (due[k], k))
        n = len(due)
        expected = {
            order[i]: max(i // capacity, min(due[order[i + j * capacity]] - j for j in range((n - 1 - i) // capacity + 1))) for i in range(n)
        }
        assert got == expected
    with pytest.raises(ValueError):
        planning.pull_in_times(rows, 0, ["unit"])


def test_plan_covers_every_running_engine(spark, sf_small):
    plan = planning.maintenance_plan(spark, sf_small).toPandas()
    assert len(plan) == modeling.engine_rul_forecast(spark, sf_small).count()
    assert plan.groupby("pull_in").size().max() <= 3 and (plan["late"] == (plan["pull_in"] > plan["due_in"])).all()
