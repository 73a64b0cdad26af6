"""Choosing model settings, and stating how far predictions can be trusted, on unseen engines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.channels import ENGINE, model_feature_names
from fleetcast.operators.blocks import group_median, order_statistics
from fleetcast.operators.crossval import (
    fold_moments,
    leave_one_out_models,
    merged,
    ridge_from_moments,
    with_folds,
    with_group_predictions,
)
from fleetcast.operators.health import add_life_metrics
from fleetcast.operators.rolling import add_rolling_features
from fleetcast.plans.modeling import fleet_predictions
from fleetcast.session import fresh_output_dir
from fleetcast.sources.feed import curated_readings
from fleetcast.sources.modeltable import write_model


def _folded_readings(spark: SparkSession, data_dir: str, subset: str, folds: int) -> DataFrame:
    """The subset's training readings with their remaining life and their engine's fold."""
    readings = curated_readings(spark, data_dir, split="train", subset=subset, positions=True)
    return with_folds(add_life_metrics(readings, drift=False).drop("health_rul"), folds)


def tune_ridge_model(spark: SparkSession, data_dir: str, subset: str = "FD001", l2: Sequence[float] = (1.0, 10.0, 100.0),
                     windows: Sequence[int] = (5, 10), folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Choose penalty and rolling window by cross-validation over whole engines.

    Every engine is predicted by a model that never saw it; its error is the root mean
    squared difference from the true remaining life.  The setting with the smallest median
    error is fitted on all engines and stored as the ``model`` table below ``out_dir``, next
    to the ``errors`` of every engine.  Returns one row per setting.  Each window takes three
    passes over its training frame, however many penalties and folds there are.
    """
    target = out_dir or fresh_output_dir(spark, "tune_ridge_model")
    readings = _folded_readings(spark, data_dir, subset, folds)
    moments = {}
    for window in windows:
        features = model_feature_names(window)
        frame = add_rolling_features(readings, window, vector="features").persist(StorageLevel.MEMORY_AND_DISK)
        moments[window] = fold_moments(frame, features, vector="features")
        predicted = with_group_predictions(frame, leave_one_out_models(moments[window], features, l2, window), vector="features")
        each = predicted.select("unit", "rul", F.posexplode("predictions").alias("setting", "prediction"))
        error = F.sqrt(F.avg((F.col("prediction") - F.col("rul")) ** 2))
        errors = each.groupBy("unit", "setting").agg(error.alias("rmse"))
        penalty = F.element_at(F.array(*[F.lit(float(v)) for v in l2]), F.col("setting") + 1)
        errors = errors.select("unit", penalty.alias("l2"), F.lit(window).alias("rolling_window"), "rmse")
        errors.write.parquet(f"{target}/errors/window={window}")
        frame.unpersist()
    errors = spark.read.parquet(*[f"{target}/errors/window={w}" for w in windows])
    medians = group_median(errors, ["l2", "rolling_window"], "rmse", "median_rmse")
    results = sorted(medians.collect(), key=lambda r: (r["median_rmse"], r["l2"], r["rolling_window"]))  # one row per setting
    best = results[0]["l2"], results[0]["rolling_window"]
    every = merged(list(moments[best[1]].values()))
    write_model(spark, ridge_from_moments(every, model_feature_names(best[1]), *best), f"{target}/model")
    rows = [(r["l2"], r["rolling_window"], r["n"], r["median_rmse"], (r["l2"], r["rolling_window"]) == best) for r in results]
    return spark.createDataFrame(rows, "l2 double, rolling_window int, engines long, median_rmse double, best boolean")


def rul_prediction_intervals(spark: SparkSession, data_dir: str, subset: str = "FD001", coverage: float = 0.8,
                             folds: int = 5, l2: float = 10.0, window: int = 5) -> DataFrame:
    """Remaining life of running engines with bounds that hold for a share ``coverage`` of unseen ones.

    Conformal calibration over whole engines: each training engine is predicted without
    having been fitted on, and its error is the distance that a share ``coverage`` of its
    readings keep.  The half width is the k-th smallest engine error, k = (n + 1) * coverage
    rounded up for n engines; with too few engines there are no bounds.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, got {coverage}")
    features = model_feature_names(window)
    frame = add_rolling_features(_folded_readings(spark, data_dir, subset, folds), window, vector="features")
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    moments = fold_moments(frame, features, vector="features")
    predicted = with_group_predictions(frame, leave_one_out_models(moments, features, [l2], window), vector="features")
    away = predicted.select(*ENGINE, F.abs(F.col("predictions")[0] - F.col("rul")).alias("away"))
    share = F.greatest(F.ceil(F.round(F.col("n") * coverage, 9)), F.lit(1))
    engines = order_statistics(away, ENGINE, "away", F.array(share)).select(F.lit(0).alias("all"), "away")
    rank = F.ceil(F.round((F.col("n") + 1) * coverage, 9))
    half = order_statistics(engines, ["all"], "away", F.array(rank)).first()
    frame.unpersist()
    width = F.lit(half["away"] if half else None).cast("double")
    model = ridge_from_moments(merged(list(moments.values())), features, l2, window)
    scored = fleet_predictions(spark, data_dir, model, "test", subset)
    bounds = [(F.col("pred_rul") - width).alias("lower"), (F.col("pred_rul") + width).alias("upper")]
    return scored.select("subset", "unit", "cycle", "pred_rul", *bounds)
