"""Near-duplicate join: texts whose sets of word shingles have a high Jaccard similarity.

1. Every text gets MinHash values.  Texts with equal shingle sets become one.
2. Texts that agree in a band of values meet in a bucket.  There, MinHash values are
   compared step by step with a few leaders, and a pair is dropped as soon as the
   posterior probability that it is similar falls below a tolerance.  What remains of a
   leader forms its canopy.  Leaders differ clearly from each other, and canopies reach
   far enough that two similar texts always share one.  So a bucket of many near copies
   gives a row per text, not one per pair.
3. In each canopy all pairs are verified exactly on the full shingle sets, in blocks.
4. Similar texts are joined to classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import arrow_schema, map_texts
from fleetcast.llm.components import components
from fleetcast.llm.storage import stored
from fleetcast.llm.words import hash_words, mix, shingle_set

BANDS, BAND_VALUES = 24, 5  #: at similarity 0.8, 1 pair in 13,000 shares no band; at 0.85, 1 in 600,000
COMPARED = 64  #: MinHash values that are compared, a byte of each
STEP = 16  #: values compared at a time
TOLERANCE = 1e-5
CANOPY_REACH, CANOPY_CORE = 0.2, 0.45  #: least similarity to belong to a leader, and to need no canopy of one's own
BLOCK = 1024  #: expected texts in a block of a canopy

_FACTORS = np.random.default_rng(5).integers(0, 1 << 32, (2, BANDS * BAND_VALUES), np.uint64).astype(np.uint32)
_FACTORS[0] |= 1


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of a non-empty shingle set under each of the hash functions."""
    low, best = shingles.astype(np.uint32), np.full(_FACTORS.shape[1], 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        values = _FACTORS[0][:, None] * low[at : at + 4096] + _FACTORS[1][:, None]
        best = np.minimum(best, values.min(1))
    return best


@cache
def least_matches(similarity: float, tolerance: float = TOLERANCE) -> list[int]:
    """By number of compared values, the fewest matches that keep a pair alive.

    With fewer, the posterior probability (flat prior) that the similarity is at least
    ``similarity`` is below ``tolerance``.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    out = []
    for n in range(COMPARED + 1):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= similarity].sum() >= tolerance * density.sum():
                break
        out.append(m)
    return out


def surviving(leader: np.ndarray, others: np.ndarray, similarity: float = CANOPY_REACH) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``others`` that may be as similar to ``leader``, and their share of equal values."""
    alive, matches, least = np.arange(len(others)), np.zeros(len(others), int), least_matches(similarity)
    for at in range(0, COMPARED, STEP):
        matches = matches + (others[alive, at : at + STEP] == leader[at : at + STEP]).sum(1)
        keep = matches >= least[at + STEP]
        alive, matches = alive[keep], matches[keep]
    return alive, matches / COMPARED


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``same`` (equal for equal shingle sets), ``bands`` and ``values``; null without words."""

    def sign(texts: list[str | None]) -> tuple[list, list, list]:
        words, at = hash_words(texts)
        same, bands, values = [], [], []
        number = np.arange(1, BANDS + 1, dtype=np.uint64)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if a == b:
                same.append(None), bands.append(None), values.append(None)
                continue
            shingles = shingle_set(words[a:b], width)
            best = minhash(shingles)
            total = number.copy()
            for column in best.reshape(BANDS, BAND_VALUES).T:
                total = mix(total * np.uint64(31) + column)
            same.append(np.array([shingles.sum(), mix(shingles + np.uint64(1)).sum()]).tobytes())
            bands.append(total.view(np.int64))
            values.append((best[:COMPARED] >> np.uint32(13)).astype(np.uint8).tobytes())
        return same, bands, values

    return map_texts(docs, sign, "same binary, bands array<long>, values binary")


def _canopies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leader and member rows of buckets that arrive in order of ``band``, ``id``.

    A text is compared with the leaders before it, so that only leaders are kept.
    """
    schema = arrow_schema("leader long, id long")
    current, leaders = None, []  # of the bucket at the end of the last batch: id and values
    for batch in batches:
        bands, ids = (batch.column(c).to_numpy() for c in ("band", "id"))
        values = np.frombuffer(b"".join(batch.column("values").to_pylist()), np.uint8).reshape(-1, COMPARED)
        starts = np.flatnonzero(np.diff(bands, prepend=bands[0] - 1)) if len(bands) else np.zeros(0, int)
        ends = np.append(starts[1:], len(bands))
        out = []
        for start, end in zip(starts, ends, strict=True):
            if bands[start] != current:
                if end - start == 1 and end < len(bands):
                    continue
                current, leaders = bands[start], []
            own, rows = ids[start:end], values[start:end]
            open_rows = np.ones(len(own), bool)
            for leader, signature in leaders:
                alive, share = surviving(signature, rows)
                out.append((np.full(len(alive), leader), own[alive]))
                open_rows[alive[share >= CANOPY_CORE]] = False
            while open_rows.any():
                first = int(open_rows.argmax())
                open_rows[first] = False
                leaders.append((own[first], rows[first]))
                alive, share = surviving(rows[first], rows[first + 1 :])
                alive = alive + first + 1
                out.append((np.full(len(alive), own[first]), own[alive]))
                open_rows[alive[share >= CANOPY_CORE]] = False
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)], schema=schema)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles for every two sets, by products of slabs of the incidence matrix."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    owner, column = owner[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        slab = np.zeros((len(sets), min(4096, int(column[b - 1]) - low + 1)), np.float32)
        slab[owner[a:b], column[a:b] - low] = 1
        total += slab @ slab.T
    return total


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Symmetric matrix of the pairs with at least ``threshold`` Jaccard similarity."""
    common, sizes = _overlaps(sets), np.array([len(s) for s in sets])
    similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(similar, False)
    return similar


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Class and number of links of every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``threshold``; a shorter text is one shingle.  Returns
    ``doc_id``, ``class_id`` (the smallest id among the texts reached over links) and
    ``n_links``.  A text without words is alone in its class.  Needs ``doc_id`` without
    repeats; rows without an id are left out.
    """
    signed = stored(signatures(docs.where("doc_id is not null"), width), "signatures")
    sets = signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    sets = stored(sets, "distinct-texts")
    distinct = signed.join(sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    bucketed = distinct.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"), "values")
    canopies = bucketed.repartition("band").sortWithinPartitions("band", "id").mapInArrow(_canopies, "leader long, id long").distinct()
    canopies = stored(canopies, "canopies")
    members = canopies.union(canopies.select("leader", "leader").distinct())
    blocks = F.ceil((F.col("n") + 1) / BLOCK).cast("int")
    sizes = canopies.groupBy("leader").agg(F.count(F.lit(1)).alias("n")).select("leader", blocks.alias("blocks"))
    homes = members.groupBy("id").agg(F.sort_array(F.collect_set("leader")).alias("homes")).join(sets.select("id", "copies"), "id")
    # The members grow with the corpus: a merge join moves the texts once, at every size.
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(homes.hint("merge"), "id")
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "block").alias("low"), F.greatest(x, "block").alias("high")))
    placed = (
        texts.withColumn("leader", F.explode("homes")).join(sizes, "leader").withColumn("block", own)
        .withColumn("pair", F.explode(pairs)).select("leader", "pair.low", "pair.high", "block", "id", "copies", "homes", "text")
    )

    def verify(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        leader, low, high = key
        group = group.sort_values("id")
        words, at = hash_words(group["text"].tolist())
        similar = similar_pairs([shingle_set(words[a:b], width) for a, b in zip(at[:-1], at[1:], strict=True)], threshold)
        block, ids = group["block"].to_numpy(), group["id"].to_numpy()
        if low != high:
            similar &= block[:, None] != block
        # A pair that shares several canopies counts in the first of them.
        earlier = [set(h[: np.searchsorted(h, leader)]) for h in group["homes"]]
        if any(earlier):
            for a, b in zip(*np.nonzero(similar), strict=True):
                similar[a, b] = earlier[a].isdisjoint(earlier[b])
        root = np.arange(len(ids))
        while True:  # the smallest id within reach, by steps
            reached = np.minimum(root, np.where(similar, root, len(ids)).min(1))
            reached = reached[reached]
            if (reached == root).all():
                break
            root = reached
        links = similar @ group["copies"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root], "links": links})[links > 0]

    found = stored(placed.groupBy("leader", "low", "high").applyInPandas(verify, "a long, b long, links long"), "similar-texts")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = sets.join(links, "id", "left").join(components(found.select("a", "b")), "id", "left").select(
        "same", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    joined = signed.select("doc_id", "same").join(classes, "same", "left")
    return joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
