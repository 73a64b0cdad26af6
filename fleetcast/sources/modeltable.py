"""Model tables: one row per feature of a ridge model.

Schema: ``position int, feature string, coef double, x_mean double,
x_std double, intercept double, l2 double, rolling_window int``.  The model's
intercept, penalty and rolling window repeat on every row, so a table is
self-describing and scoring uses the window the model was trained with.
A table may hold several models told apart by ``model_id``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.ridge import RidgeModel
from fleetcast.sources.tables import read_table

MODEL_SCHEMA = (
    "position int, feature string, coef double, x_mean double, x_std double, "
    "intercept double, l2 double, rolling_window int"
)
MODEL_COLUMNS = ["position", "feature", "coef", "x_mean", "x_std", "intercept", "l2", "rolling_window"]
DEPLOYED_TABLE = "deployed_models"


def model_frame(spark: SparkSession, model: RidgeModel) -> DataFrame:
    return spark.createDataFrame(model.rows(), MODEL_SCHEMA)


def write_model(spark: SparkSession, model: RidgeModel, path: str) -> DataFrame:
    """Write the model table into a new folder ``path`` and return the stored rows."""
    model_frame(spark, model).coalesce(1).write.parquet(path)
    return read_model_table(spark, path)


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored model rows in position order."""
    return spark.read.parquet(path).select(*MODEL_COLUMNS).orderBy("position")


def validate_model(rows: DataFrame, label: str = "model") -> None:
    """Raise ``ValueError`` unless the rows form one complete, consistent model.

    Positions must run 0..d-1 without gaps or repeats, feature names must be
    distinct, every x_std positive, and intercept, l2 and rolling_window the
    same on every row.  One aggregate row is all that reaches the driver.
    """
    check = rows.agg(
        F.count(F.lit(1)).alias("d"),
        F.count_distinct("position").alias("positions"),
        F.min("position").alias("lo"),
        F.max("position").alias("hi"),
        F.count_distinct("feature").alias("features"),
        F.min("x_std").alias("min_std"),
        F.count_distinct("intercept").alias("intercepts"),
        F.count_distinct("l2").alias("penalties"),
        F.count_distinct("rolling_window").alias("windows"),
        F.count(F.when(F.col("feature").isNull() | F.col("position").isNull(), 1)).alias("nulls"),
    ).first()
    d = check["d"]
    if d == 0:
        raise ValueError(f"{label}: no rows")
    problems = []
    if check["nulls"]:
        problems.append("NULL position or feature")
    if check["positions"] != d or check["lo"] != 0 or check["hi"] != d - 1:
        problems.append("positions are not 0..d-1 without gaps or repeats")
    if check["features"] != d:
        problems.append("repeated feature names")
    if check["min_std"] is None or not check["min_std"] > 0:
        problems.append("non-positive x_std")
    if check["intercepts"] != 1 or check["penalties"] != 1 or check["windows"] != 1:
        problems.append("intercept, l2 or rolling_window differ between rows")
    if problems:
        raise ValueError(f"{label} is invalid: " + "; ".join(problems))


def deployed_model_rows(spark: SparkSession, data_dir: str, model_id: int) -> DataFrame:
    """One deployed model, validated, in position order."""
    rows = read_table(spark, data_dir, DEPLOYED_TABLE).filter(F.col("model_id") == F.lit(model_id))
    validate_model(rows, f"model {model_id}")
    return rows.select(*MODEL_COLUMNS).orderBy("position")


def to_model(rows: DataFrame) -> RidgeModel:
    """Collect a model table (one row per feature, a few dozen rows) into a RidgeModel."""
    got = sorted(rows.select(*MODEL_COLUMNS).collect(), key=lambda r: r["position"])
    if not got:
        raise ValueError("empty model table")
    return RidgeModel(
        features=[r["feature"] for r in got],
        coef=np.array([r["coef"] for r in got], dtype=float),
        x_mean=np.array([r["x_mean"] for r in got], dtype=float),
        x_std=np.array([r["x_std"] for r in got], dtype=float),
        intercept=float(got[0]["intercept"]),
        l2=float(got[0]["l2"]),
        rolling_window=int(got[0]["rolling_window"]),
    )


def deployed_models(spark: SparkSession, data_dir: str) -> dict[int, RidgeModel]:
    """Every deployed model, validated, by model id."""
    table = read_table(spark, data_dir, DEPLOYED_TABLE)
    ids = sorted(r[0] for r in table.select("model_id").distinct().collect())
    return {i: to_model(deployed_model_rows(spark, data_dir, i)) for i in ids}
