"""Exact top-k search by inner product, with a table of distances to pivots.

Distances of every vector to a few pivots are known beforehand.  For a query, the
triangle inequality turns them into a lower bound on its distance to each candidate
(the maximum over pivots), hence an upper bound on the inner product.  Candidates are
evaluated from the highest bound down until no bound can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
QUERY_BLOCK, ROW_BLOCK = 2048, 16_384  #: expected rows in a block
STEP = 512  #: candidates evaluated at a time


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors that lie far apart: each next one has the largest distance to those before it."""
    if not len(vectors):
        return vectors
    picked, nearest = [0], np.full(len(vectors), np.inf)
    while len(picked) < min(count, len(vectors)):
        nearest = np.minimum(nearest, ((vectors - vectors[picked[-1]]) ** 2).sum(1))
        picked.append(int(nearest.argmax()))
    return vectors[picked]


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0))


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, pivots: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query: highest score, then smallest id."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    # Of equal vectors only the k + 1 smallest ids can be results (one of them may be the query itself).
    _, group = np.unique(rows, axis=0, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
    rank = np.arange(len(ids)) - np.repeat(starts, np.diff([*starts, len(ids)]))
    keep = np.sort(by_group[rank <= k])
    ids, rows = ids[keep], rows[keep]
    table, to_pivots = _distances(rows, pivots), _distances(queries, pivots)
    squares = (rows * rows).sum(1)
    found = []
    for query_id, query, own in zip(query_ids, queries, to_pivots, strict=True):
        scale = squares + query @ query
        # Half the squared lengths less the squared distance; the margin covers rounding of the distances.
        bounds = (scale - np.abs(table - own).max(1, initial=0) ** 2) / 2 + 1e-6 * scale + 1e-6
        bounds[ids == query_id] = -np.inf
        ranked = np.argsort(-bounds, kind="stable")
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
        for at in range(0, len(ranked), STEP):
            if bounds[ranked[at]] == -np.inf or len(best) == k and bounds[ranked[at]] < best[-1]:
                break
            step = ranked[at : at + STEP]
            step = step[bounds[step] > -np.inf]
            best_ids, best = np.concatenate([best_ids, ids[step]]), np.concatenate([best, rows[step] @ query])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best.astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def quantized(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``vector`` with components ``floor(scale * x)``; rows without usable vectors are left out.

    A vector is usable if it is not null, has components, and all of them are finite numbers.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
        .where("vec_id is not null and size(x) > 0")
        .where(F.forall("x", finite))
        .select("vec_id", F.transform("x", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, pivot_sample: int = 1000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each row of ``queries``.

    Both hold ``vec_id`` and ``vector`` of whole numbers.  Returns ``query_id``, ``rank``
    from 1, ``vec_id``, ``score``; ties go to smaller ids, a query never finds its own
    id, and a vector shorter than another counts as ending in zeros.  Queries and rows
    meet in blocks; pivots come from the ``pivot_sample`` rows with the smallest hashes.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivot_sample).toPandas()
    width = max([0, *sample["vector"].map(len)])
    pivots = choose_pivots(_matrix(sample["vector"], width))
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    row_blocks = -(-vectors.count() // ROW_BLOCK) or 1
    block = lambda salt, n: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(block("query", query_blocks).alias("q"), every(row_blocks).alias("r"), "vec_id", "vector")
    right = vectors.select(every(query_blocks).alias("q"), block("row", row_blocks).alias("r"), "vec_id", "vector")

    def search(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        wide = max([width, *own["vector"].map(len), *rows["vector"].map(len)])
        points = np.pad(pivots, ((0, 0), (0, wide - width))) if len(pivots) else np.zeros((0, wide))
        return search_block(own["vec_id"].to_numpy(), _matrix(own["vector"], wide), rows["vec_id"].to_numpy(), _matrix(rows["vector"], wide), points, k)

    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
