"""Maintenance countdown expressions: failure probability, buckets and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maintenance countdown buckets: (exclusive lower edge, inclusive upper edge, label).
# Ranges are right-closed, so 10 is "0-10" and 101 is "100+"; values at or below
# -1 or above 10000 fall in no bucket.
BUCKETS: list[tuple[int, int, str]] = [
    (-1, 10, "0-10"),
    (10, 20, "11-20"),
    (20, 30, "21-30"),
    (30, 50, "31-50"),
    (50, 100, "51-100"),
    (100, 10_000, "100+"),
]
BUCKET_LABELS: list[str] = [label for _, _, label in BUCKETS]

DUE_LABEL = "Due <=30"
NOT_DUE_LABEL = "Not due"
DUE_THRESHOLD = 30


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def failure_probability(rul: str | Column, horizon: int = 30, scale: float = 10.0) -> Column:
    """Logistic probability of failure within ``horizon`` cycles.

    ``1 / (1 + exp((rul - horizon) / scale))``: exactly 0.5 at the horizon,
    rising toward 1 as remaining life shrinks.  ``exp`` overflows to infinity
    for very long lives, which gives 0.0 rather than an error.
    """
    if not scale > 0:
        raise ValueError(f"scale must be positive, got {scale}")
    x = (_col(rul).cast("double") - F.lit(float(horizon))) / F.lit(float(scale))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(x))


def maintenance_bucket(due_in: str | Column) -> Column:
    """Right-closed countdown bucket label, NULL outside (-1, 10000]."""
    x = _col(due_in)
    expr = None
    for lo, hi, label in BUCKETS:
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bucket_ordinal(bucket: str | Column) -> Column:
    """1 for "0-10" up to 6 for "100+"; NULL for a NULL or unknown bucket."""
    b = _col(bucket)
    expr = None
    for i, label in enumerate(BUCKET_LABELS, start=1):
        cond = b == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def maintenance_flag(due_in: str | Column, threshold: int = DUE_THRESHOLD) -> Column:
    """"Due <=30" when due within ``threshold`` cycles, else "Not due"."""
    return F.when(_col(due_in) <= F.lit(threshold), F.lit(DUE_LABEL)).otherwise(F.lit(NOT_DUE_LABEL))


def clip_unit_interval(x: str | Column) -> Column:
    """Clip to [0, 1] keeping NULL as NULL (``least``/``greatest`` would turn NULL into a bound)."""
    c = _col(x)
    return F.when(c < F.lit(0.0), F.lit(0.0)).when(c > F.lit(1.0), F.lit(1.0)).otherwise(c)
