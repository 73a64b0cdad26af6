"""Model jobs: rolling features, scaling, ridge training, scoring and splits.

Training frames hold the training engines of one subset with their remaining
life and rolling features.  Scoring reads the model's own rolling window from
the model table, so a model is always applied with the features it was
trained on.
"""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, ENGINE, model_feature_names, rolling_feature_names
from fleetcast.operators.blocks import DEFAULT_BLOCK_CYCLES
from fleetcast.operators.crossval import with_group_predictions
from fleetcast.operators.health import add_life_metrics, drop_blocks
from fleetcast.operators.ridge import RidgeModel, fit_ridge, prediction
from fleetcast.operators.rolling import add_rolling_features
from fleetcast.operators.scaling import feature_stats, zscore_apply, zscore_fit
from fleetcast.operators.split import holdout_units as pick_holdout
from fleetcast.operators.split import split_by_unit, tag_sides
from fleetcast.plans.text import scan_subset
from fleetcast.session import fresh_output_dir
from fleetcast.sources.export import read_csv, write_csv
from fleetcast.sources.feed import curated_readings, latest_blocked, latest_readings, read_feed
from fleetcast.sources.modeltable import (
    MODEL_SCHEMA,
    deployed_model_rows,
    deployed_models,
    model_frame,
    read_model_table,
    to_model,
    write_model,
)
from fleetcast.sources.tables import read_table

log = logging.getLogger(__name__)

KEY = ["subset", "split", "unit", "cycle"]
TEXT_ENGINE = ("subset", "unit")
TEXT_ORDER = ("cycle", "source_file", "line_no")
PREDICTION_COLUMNS = ["subset", "split", "unit", "cycle", "pred_rul"]


# ----------------------------------------------------------------------------- features


def rolling_features(spark: SparkSession, data_dir: str, window: int = 5,
                     block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """Rolling mean and population std of every channel for every current reading."""
    readings = curated_readings(spark, data_dir, block_cycles=block_cycles, positions=True)
    out = add_rolling_features(readings, window, block_cycles=block_cycles, laid_out=True)
    return drop_blocks(out).select(*KEY, *rolling_feature_names(window))


def fleet_training_frame(spark: SparkSession, data_dir: str, subset: str | None = "FD001", window: int = 5,
                         block_cycles: int = DEFAULT_BLOCK_CYCLES, vector: str | None = None) -> DataFrame:
    """Training engines of ``subset`` (None: of all): current readings, ``rul`` and rolling features.

    ``vector`` as for rolling features.
    """
    readings = curated_readings(spark, data_dir, split="train", subset=subset, block_cycles=block_cycles,
                                positions=True)
    labelled = add_life_metrics(readings, drift=False, block_cycles=block_cycles).drop("health_rul")
    return add_rolling_features(labelled, window, block_cycles=block_cycles, vector=vector)


def text_training_frame(spark: SparkSession, data_dir: str, subset: str = "FD001",
                        window: int = 5) -> DataFrame:
    """Training frame of a subset's delivered training files (strict scan).

    An engine is ``(subset, unit)``; repeated lines stay repeated and are
    ordered by file and line number within a cycle.
    """
    rows = scan_subset(spark, data_dir, subset, "train", tolerant=False)
    labelled = add_life_metrics(rows, TEXT_ENGINE, drift=False).drop("health_rul")
    return add_rolling_features(labelled, window, keys=TEXT_ENGINE, order=TEXT_ORDER)


def feature_scaling(spark: SparkSession, data_dir: str, subset: str = "FD001", window: int = 5) -> DataFrame:
    """Mean and guarded std of each of the 72 zero-filled model features."""
    return feature_stats(fleet_training_frame(spark, data_dir, subset, window), model_feature_names(window))


# ----------------------------------------------------------------------------- z-scores


def _train_latest(spark: SparkSession, data_dir: str, subset: str | None = None) -> DataFrame:
    return drop_blocks(curated_readings(spark, data_dir, split="train", subset=subset))


def zscore_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subset and channel: mean and population std over current training readings."""
    readings = latest_readings(read_feed(spark, data_dir, split="train"))
    stats = zscore_fit(readings, CHANNELS, ["subset"])
    return stats.select("subset", "channel", "mean", "std")


def zscore_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training readings standardised with freshly fitted per-subset statistics."""
    readings = _train_latest(spark, data_dir)
    stats = zscore_fit(readings, CHANNELS, ["subset"])
    return zscore_apply(readings, stats, CHANNELS, ["subset"]).select(*KEY, *CHANNELS)


def zscore_apply_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current reading standardised with the supplied per-subset statistics.

    A reading whose subset lacks a statistic for some channel fails the job.
    """
    readings = drop_blocks(latest_blocked(read_feed(spark, data_dir)))
    stats = read_table(spark, data_dir, "scaling_stats")
    return zscore_apply(readings, stats, CHANNELS, ["subset"], require=True).select(*KEY, *CHANNELS)


# ----------------------------------------------------------------------------- training


def _fit(frame: DataFrame, window: int, l2: float) -> RidgeModel:
    """Fit on a persisted frame: the moment pass and the Gram pass read it once each."""
    cached = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_ridge(cached, model_feature_names(window), "rul", l2, rolling_window=window)
    finally:
        cached.unpersist()


def ridge_fit(spark: SparkSession, data_dir: str, subset: str = "FD001", l2: float = 1.0,
              window: int = 5) -> DataFrame:
    """Ridge coefficients and intercept for the subset's training frame."""
    if l2 < 0:
        raise ValueError(f"l2 must be >= 0, got {l2}")
    model = _fit(fleet_training_frame(spark, data_dir, subset, window), window, l2)
    return model_frame(spark, model).select("position", "feature", "coef", "intercept")


def fleet_train_model(spark: SparkSession, data_dir: str, subset: str = "FD001", l2: float = 10.0,
                      window: int = 5, out_dir: str | None = None) -> DataFrame:
    """Fit the ridge model on a subset's training engines from the feed; store the model table."""
    if l2 < 0:
        raise ValueError(f"l2 must be >= 0, got {l2}")
    model = _fit(fleet_training_frame(spark, data_dir, subset, window), window, l2)
    return write_model(spark, model, out_dir or fresh_output_dir(spark, "fleet_train_model"))


def train_model(spark: SparkSession, data_dir: str, subset: str = "FD001", l2: float = 10.0,
                window: int = 5, out_dir: str | None = None) -> DataFrame:
    """Fit the ridge model on a subset's delivered training files; store the model table."""
    if l2 < 0:
        raise ValueError(f"l2 must be >= 0, got {l2}")
    model = _fit(text_training_frame(spark, data_dir, subset, window), window, l2)
    return write_model(spark, model, out_dir or fresh_output_dir(spark, "train_model"))


# ----------------------------------------------------------------------------- scoring


def score_readings(readings: DataFrame, model: RidgeModel, keys=ENGINE, order=("cycle",),
                   laid_out: bool = False) -> DataFrame:
    """Add ``pred_rul`` using the model's own rolling window (``laid_out`` as for rolling features)."""
    feats = add_rolling_features(readings, model.rolling_window, keys=keys, order=order, laid_out=laid_out)
    return feats.withColumn("pred_rul", prediction(model, feats))


def fleet_predictions(spark: SparkSession, data_dir: str, model: RidgeModel, split: str = "test",
                      subset: str | None = None) -> DataFrame:
    """Predicted remaining life for every current reading of a split (lazy)."""
    readings = curated_readings(spark, data_dir, split=split, subset=subset, positions=True)
    return drop_blocks(score_readings(readings, model, laid_out=True)).select(*PREDICTION_COLUMNS)


def fleet_batch_score(spark: SparkSession, data_dir: str, model_id: int = 1001, split: str = "test",
                      out_dir: str | None = None) -> DataFrame:
    """Score every engine of a split with a deployed model and store the predictions table."""
    model = to_model(deployed_model_rows(spark, data_dir, model_id))
    target = out_dir or fresh_output_dir(spark, "fleet_batch_score")
    fleet_predictions(spark, data_dir, model, split).write.parquet(target)
    return spark.read.parquet(target)


def batch_score(spark: SparkSession, data_dir: str, model_id: int = 1001, subset: str = "FD001",
                split: str = "test", out_dir: str | None = None) -> DataFrame:
    """Score a subset's delivered files with a deployed model; export the predictions as CSV.

    Files are scanned with the tolerant rule; every scanned row gets a
    prediction, keyed by its file and line number.
    """
    model = to_model(deployed_model_rows(spark, data_dir, model_id))
    rows = scan_subset(spark, data_dir, subset, split, tolerant=True)
    scored = score_readings(rows, model, TEXT_ENGINE, TEXT_ORDER)
    out = scored.select(
        "source_file", "line_no", "subset", "unit", "cycle", F.col("pred_rul").cast("double").alias("pred_rul")
    )
    target = out_dir or fresh_output_dir(spark, "batch_score")
    write_csv(out, target)
    return read_csv(spark, target, out.schema)


def _all_model_predictions(readings: DataFrame, models: dict[int, RidgeModel], carry: list[str],
                           laid_out: bool) -> DataFrame:
    """``model_id, *KEY, *carry, pred_rul`` for every model and curated reading.

    ``laid_out`` as for rolling features: true only when ``readings`` is the
    stored table itself, since the in-place plan reads its input twice.

    Rolling features are computed once per distinct window; a row's
    predictions are an array, which is stacked into rows.
    """
    by_window: dict[int, list[int]] = defaultdict(list)
    for model_id, model in models.items():
        by_window[model.rolling_window].append(model_id)
    parts = []
    for window, ids in sorted(by_window.items()):
        feats = drop_blocks(add_rolling_features(readings, window, laid_out=laid_out, vector="_features"))
        every = with_group_predictions(feats, {0: [models[i] for i in ids]}, "_all", F.lit(0), "_features")
        stacked = every.select(*KEY, *carry, F.posexplode("_all").alias("_at", "pred_rul"))
        model_id = F.element_at(F.array(*[F.lit(i).cast("long") for i in ids]), F.col("_at") + 1)
        parts.append(stacked.select(model_id.alias("model_id"), *KEY, *carry, "pred_rul"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predict_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deployed model applied to every current training reading."""
    models = deployed_models(spark, data_dir)
    readings = curated_readings(spark, data_dir, split="train", positions=True)
    return _all_model_predictions(readings, models, [], laid_out=True)


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest model that existed when a reading arrived predicts for it.

    For audits of past decisions.  Among models trained at the same time the greatest id
    counts; a reading that arrived before any model has NULL ``model_id`` and ``pred_rul``.
    Each reading finds its model in the short list of training times, without a join, and
    rolling features are computed once per distinct window.
    """
    models = deployed_models(spark, data_dir)
    trained = read_table(spark, data_dir, "deployed_models").groupBy("model_id").agg(F.max(F.unix_micros("trained_at")).alias("at")).collect()
    since = F.array(*[F.struct(F.lit(r["at"]).alias("at"), F.lit(r["model_id"]).cast("long").alias("id")) for r in trained])
    in_force = F.array_max(F.filter(since, lambda m: m["at"] <= F.unix_micros(F.col("ingested_at"))))["id"]
    readings = curated_readings(spark, data_dir, positions=True).withColumn("model_id", in_force)
    columns = [*KEY, "ingested_at", "model_id"]
    out = readings.where("model_id is null").select(*columns, F.lit(None).cast("double").alias("pred_rul"))
    for window in sorted({m.rolling_window for m in models.values()}):
        own = {i: [m] for i, m in models.items() if m.rolling_window == window}
        features = add_rolling_features(readings, window, laid_out=True, vector="_features").where(F.col("model_id").isin(list(own)))
        scored = with_group_predictions(features, own, "_predictions", "model_id", "_features")
        out = out.unionByName(scored.select(*columns, F.col("_predictions")[0].alias("pred_rul")))
    return out


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deployed model and subset: how far its predictions are from the true remaining life.

    Training engines ran to failure, so every training reading has a known
    remaining life.  For each model and subset the report gives the readings
    and engines scored, the mean error (bias, predicted minus true), its
    population spread, RMSE and MAE; a model whose error on a subset grows
    is due for retraining there.  Labels and predictions come from one pass
    over the curated readings, and the statistics are partial aggregates.
    """
    models = deployed_models(spark, data_dir)
    readings = curated_readings(spark, data_dir, split="train", positions=True)
    labelled = add_life_metrics(readings, drift=False).drop("health_rul")
    preds = _all_model_predictions(labelled, models, ["rul"], laid_out=False)
    err = F.col("pred_rul") - F.col("rul")
    return preds.groupBy("model_id", "subset").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("unit").alias("engines"),
        F.avg(err).alias("mean_error"),
        F.stddev_pop(err).alias("error_std"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def train_and_score(spark: SparkSession, data_dir: str, subset: str = "FD001", l2: float = 10.0,
                    window: int = 5, out_dir: str | None = None) -> DataFrame:
    """Train on a subset's training engines, then score its test engines.

    Writes ``model`` and ``predictions`` tables below ``out_dir``.
    """
    target = out_dir or fresh_output_dir(spark, "train_and_score")
    model = to_model(fleet_train_model(spark, data_dir, subset, l2, window, f"{target}/model"))
    preds = fleet_predictions(spark, data_dir, model, "test", subset)
    preds.write.parquet(f"{target}/predictions")
    return spark.read.parquet(f"{target}/predictions")


# ----------------------------------------------------------------------------- model tables


def load_model(spark: SparkSession, data_dir: str, model_id: int = 1001) -> DataFrame:
    """One deployed model in feature order, after checking it is complete and consistent."""
    return deployed_model_rows(spark, data_dir, model_id)


def model_round_trip(spark: SparkSession, data_dir: str, model_id: int = 1002,
                     out_dir: str | None = None) -> DataFrame:
    """Write a deployed model to a new model table and read it back in position order."""
    rows = deployed_model_rows(spark, data_dir, model_id)
    target = out_dir or fresh_output_dir(spark, "model_round_trip")
    spark.createDataFrame(rows.collect(), MODEL_SCHEMA).coalesce(1).write.parquet(target)
    return read_model_table(spark, target)


# ----------------------------------------------------------------------------- splits


def _subset_engines(spark: SparkSession, data_dir: str, subset: str) -> DataFrame:
    return _train_latest(spark, data_dir, subset)


def holdout_units(spark: SparkSession, data_dir: str, subset: str = "FD001", val_fraction: float = 0.2,
                  seed: int = 0) -> DataFrame:
    """The training engines of a subset held out for validation."""
    engines = read_feed(spark, data_dir, split="train", subset=subset)
    return pick_holdout(engines, ["subset", "unit"], val_fraction, seed).select("subset", "unit")


def unit_split(spark: SparkSession, data_dir: str, subset: str = "FD001", val_fraction: float = 0.2,
               seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Every training reading of a subset tagged with its side; each side stored as a table."""
    readings = _subset_engines(spark, data_dir, subset)
    held = pick_holdout(readings, ["subset", "unit"], val_fraction, seed)
    target = out_dir or fresh_output_dir(spark, "unit_split")
    train, validation = split_by_unit(readings, held, ["subset", "unit"])
    train.write.parquet(f"{target}/train")
    validation.write.parquet(f"{target}/validation")
    return tag_sides(readings, held, ["subset", "unit"]).select("subset", "unit", "cycle", "side")


def _holdout_run(spark: SparkSession, data_dir: str, subset: str, val_fraction: float, seed: int,
                 l2: float, window: int, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Fit on the training-side engines, predict the held-out ones; store both results.

    Rolling features never cross engines, so one training frame serves both
    sides.  Returns the stored ``predictions`` and ``metrics`` tables.
    """
    frame = fleet_training_frame(spark, data_dir, subset, window)
    engines = read_feed(spark, data_dir, split="train", subset=subset)
    held = pick_holdout(engines, ["subset", "unit"], val_fraction, seed)
    train, validation = split_by_unit(frame, held, ["subset", "unit"])
    model = _fit(train, window, l2)
    preds = validation.select("subset", "unit", "cycle", "rul", prediction(model, validation).alias("pred_rul"))
    target = out_dir or fresh_output_dir(spark, "holdout_evaluation")
    preds.write.parquet(f"{target}/predictions")
    stored = spark.read.parquet(f"{target}/predictions")
    err = F.col("pred_rul") - F.col("rul")
    metrics = stored.agg(
        F.lit(subset).alias("subset"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("unit").alias("engines"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    metrics.write.parquet(f"{target}/metrics")
    return stored, spark.read.parquet(f"{target}/metrics")


def holdout_evaluation(spark: SparkSession, data_dir: str, subset: str = "FD001", val_fraction: float = 0.2,
                       seed: int = 0, l2: float = 10.0, window: int = 5,
                       out_dir: str | None = None) -> DataFrame:
    """Fit on the training-side engines and predict the held-out engines.

    RMSE and MAE over the validation rows are logged and stored as a
    ``metrics`` table below ``out_dir``; the predictions are returned.
    """
    stored, metrics = _holdout_run(spark, data_dir, subset, val_fraction, seed, l2, window, out_dir)
    m = metrics.first()
    log.info("holdout evaluation of %s: rmse=%s mae=%s over %s rows", subset, m["rmse"], m["mae"], m["rows"])
    return stored


def holdout_metrics(spark: SparkSession, data_dir: str, subset: str = "FD001", val_fraction: float = 0.2,
                    seed: int = 0, l2: float = 10.0, window: int = 5, out_dir: str | None = None) -> DataFrame:
    """Validation error of the ridge model on held-out engines, to judge it before deploying.

    One row: ``subset, rows, engines, rmse, mae`` over every held-out reading
    (errors are predicted minus true remaining life).
    """
    return _holdout_run(spark, data_dir, subset, val_fraction, seed, l2, window, out_dir)[1]


def engine_rul_forecast(spark: SparkSession, data_dir: str, model_id: int = 1001, split: str = "test",
                        due_within: int = 30) -> DataFrame:
    """Per running engine: the deployed model's remaining-life prediction at its latest cycle.

    This is what a maintenance planner reads: one row per engine of the
    split with the cycle the forecast was made at, the predicted remaining
    life and whether it falls within ``due_within`` cycles.  The latest row
    is chosen by a partial aggregate (``max_by``), so a long-lived engine is
    combined map-side and never gathered into one task.
    """
    model = to_model(deployed_model_rows(spark, data_dir, model_id))
    preds = fleet_predictions(spark, data_dir, model, split)
    latest = preds.groupBy("subset", "split", "unit").agg(
        F.max("cycle").alias("cycle"), F.max_by("pred_rul", "cycle").alias("pred_rul")
    )
    return latest.select(
        F.lit(model_id).cast("long").alias("model_id"),
        "subset",
        "split",
        "unit",
        "cycle",
        "pred_rul",
        (F.col("pred_rul") <= F.lit(due_within)).alias("due"),
    )


def split_standardize(spark: SparkSession, data_dir: str, subset: str = "FD001", val_fraction: float = 0.2,
                      seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Z-score held-out engines with statistics fitted on the training side only.

    The fitted statistics are stored as a ``stats`` table below ``out_dir``.
    """
    readings = _subset_engines(spark, data_dir, subset)
    held = pick_holdout(readings, ["subset", "unit"], val_fraction, seed)
    train, validation = split_by_unit(readings, held, ["subset", "unit"])
    target = out_dir or fresh_output_dir(spark, "split_standardize")
    zscore_fit(train, CHANNELS, ["subset"]).write.parquet(f"{target}/stats")
    stats = spark.read.parquet(f"{target}/stats")
    return zscore_apply(validation, stats, CHANNELS, ["subset"]).select("subset", "unit", "cycle", *CHANNELS)


__all__ = [
    "batch_score",
    "engine_rul_forecast",
    "feature_scaling",
    "fleet_batch_score",
    "fleet_predictions",
    "fleet_train_model",
    "fleet_training_frame",
    "holdout_evaluation",
    "holdout_metrics",
    "holdout_units",
    "load_model",
    "model_drift_report",
    "model_round_trip",
    "predict_rul",
    "ridge_fit",
    "rolling_features",
    "score_with_model_in_force",
    "split_standardize",
    "text_training_frame",
    "train_and_score",
    "train_model",
    "unit_split",
    "zscore_apply_job",
    "zscore_apply_supplied",
    "zscore_fit_job",
]
