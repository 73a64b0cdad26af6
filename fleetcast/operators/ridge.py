"""Closed-form ridge regression of remaining life, fitted and applied on Spark.

The fit minimises ``sum((z . w + b - y)^2) + l2 * |w|^2`` over scaled
features ``z = (x - x_mean) / x_std`` with the intercept fixed at
``b = mean(y)``.  The penalty is not divided by the row count, and a constant
feature (population std at most ``eps``) gets coefficient 0.

Distributed plan
----------------
1. one aggregate pass for the feature means and stds (partial aggregation,
   long form: one row per feature);
2. one pass in which every partition multiplies its own Arrow batches into a
   small ``(d+1) x (d+1)`` Gram matrix ``[Z y]^T [Z y]``; the partial matrices
   are summed by a ``groupBy`` over their entries;
3. the ``d x d`` system is solved on the driver.

Only O(d^2) numbers ever reach the driver, whatever the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.operators.blocks import balanced_sum
from fleetcast.operators.scaling import EPS, column_moments, fill_missing

GRAM_SCHEMA = "i int, j int, v double"


@dataclass
class RidgeModel:
    """A fitted ridge model: one entry per feature, in feature order."""

    features: list[str]
    coef: np.ndarray
    x_mean: np.ndarray
    x_std: np.ndarray
    intercept: float
    l2: float
    rolling_window: int

    def rows(self) -> list[tuple]:
        return [
            (i, f, float(self.coef[i]), float(self.x_mean[i]), float(self.x_std[i]),
             float(self.intercept), float(self.l2), int(self.rolling_window))
            for i, f in enumerate(self.features)
        ]


def _partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        m = np.column_stack(
            [batch.column(k).to_numpy(zero_copy_only=False).astype(np.float64) for k in range(batch.num_columns)]
        )
        g = m.T @ m
        total = g if total is None else total + g
    if total is None:
        return
    i, j = np.triu_indices(total.shape[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
        names=["i", "j", "v"],
    )


def gram_matrix(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """``A^T A`` for the matrix whose columns are ``columns`` (no NULLs allowed)."""
    k = len(columns)
    parts = df.select(*[c.alias(f"_c{n}") for n, c in enumerate(columns)])
    entries = parts.mapInArrow(_partial_gram, GRAM_SCHEMA).groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((k, k))
    for row in entries.collect():
        out[row["i"], row["j"]] = row["v"]
        out[row["j"], row["i"]] = row["v"]
    return out


def fit_ridge(df: DataFrame, features: Sequence[str], label: str = "rul", l2: float = 10.0,
              eps: float = EPS, rolling_window: int = 0) -> RidgeModel:
    """Fit the ridge model on every row of ``df``.

    Feature values and the label are zero-filled when missing or unparseable
    before any statistic is taken.
    """
    if l2 < 0:
        raise ValueError(f"l2 must be >= 0, got {l2}")
    features = list(features)
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"features missing from the training frame: {missing}")
    y = fill_missing(label)
    d = len(features)
    # d + 1 rows: one per feature and one for the label (position d).
    moments = {r["position"]: r for r in column_moments(df, [*[fill_missing(f) for f in features], y]).collect()}
    mean = np.array([moments[n]["mean"] if n in moments else 0.0 for n in range(d)], dtype=float)
    raw_std = np.array([moments[n]["std"] if n in moments else 0.0 for n in range(d)], dtype=float)
    std = np.where(raw_std > eps, raw_std, 1.0)
    rows = moments[d]["n"] if d in moments else 0
    y_mean = float(moments[d]["mean"]) if rows else 0.0
    coef = np.zeros(d)
    varying = [n for n in range(d) if raw_std[n] > eps]
    if rows and varying:
        z = [(fill_missing(features[n]) - F.lit(mean[n])) / F.lit(std[n]) for n in varying]
        g = gram_matrix(df, [*z, y - F.lit(y_mean)])
        k = len(varying)
        system = g[:k, :k] + l2 * np.eye(k)
        rhs = g[:k, k]
        try:
            solution = np.linalg.solve(system, rhs)
        except np.linalg.LinAlgError:
            solution = np.linalg.lstsq(system, rhs, rcond=None)[0]
        coef[varying] = solution
    return RidgeModel(features, coef, mean, std, y_mean, float(l2), int(rolling_window))


def prediction(model: RidgeModel, df: DataFrame | None = None) -> Column:
    """``intercept + sum(coef * (x - x_mean) / x_std)`` with missing x read as 0.0.

    The parameters travel inside the expression as literals.  With ``df``
    given, a model feature absent from it raises ``ValueError``.
    """
    if df is not None:
        absent = [f for f in model.features if f not in df.columns]
        if absent:
            raise ValueError(f"model features missing from the input: {absent}")
    terms = [
        F.lit(float(model.coef[n])) * (fill_missing(f) - F.lit(float(model.x_mean[n]))) / F.lit(float(model.x_std[n]))
        for n, f in enumerate(model.features)
    ]
    return F.lit(float(model.intercept)) + balanced_sum(terms)
