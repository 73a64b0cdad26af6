"""Gram matrices of groups of rows, summed partition by partition."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.operators.vectors import matrix


def grouped_gram(df: DataFrame, group: str, columns: Sequence[Column],
                 shifts: Mapping[int | str, np.ndarray] | None = None, vector: str | None = None) -> dict[int | str, np.ndarray]:
    """``A^T A`` per value of ``group``, for the matrix ``A`` of the group's ``columns`` (no NULLs).

    ``columns`` follow those of the packed column ``vector``.
    ``shifts`` gives each group a row that is subtracted first.  Every task multiplies its own
    Arrow batches, and only one matrix per group reaches the driver, so there must be few groups.
    """
    kind, arrow = ("string", pa.string()) if dict(df.dtypes)[group] == "string" else ("int", pa.int32())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int | str, np.ndarray] = {}
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            rows = np.hstack([matrix(c) for c in reversed(batch.columns[1:])])
            for key in set(keys.tolist()):
                own = rows if (keys == key).all() else rows[keys == key]
                own = own if shifts is None else own - shifts[key]
                sums[key] = sums.get(key, 0.0) + own.T @ own
        for key, m in sums.items():
            i, j = np.triu_indices(len(m))
            arrays = [pa.array([key] * len(i), arrow), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(m[i, j])]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "i", "j", "v"])

    rest = F.array(*[c.cast("double") for c in columns]).alias("_x")
    picked = df.select(F.col(group).cast(kind), rest, *([F.col(vector)] if vector else []))
    entries = picked.mapInArrow(products, f"key {kind}, i int, j int, v double").groupBy("key", "i", "j").agg(F.sum("v").alias("v"))
    found = entries.collect()
    width = max((r["j"] for r in found), default=-1) + 1
    out: dict[int | str, np.ndarray] = {}
    for r in found:
        out.setdefault(r["key"], np.zeros((width, width)))[[r["i"], r["j"]], [r["j"], r["i"]]] = r["v"]
    return out
