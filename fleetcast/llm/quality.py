"""Quality classifier: a small convolutional network over the bytes of a text.

A text is cut into overlapping chunks that together cover all of its bytes.
Learned filters slide over each chunk and keep their strongest response; a hidden
layer turns those responses into chunk features, whose mean and maximum over the
text give one probability.  The strongest responses of a chunk also show how varied
it is, so that endless repetition stands out as well as odd symbols.

Plain numpy: training runs on a bounded sample of labelled rows, scoring runs in
Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import map_texts

CHUNK = 256  #: filter positions in a chunk
WIDTH = 6  #: bytes that a filter sees
SPAN = CHUNK + WIDTH - 1  #: bytes in a chunk; neighbours share the last ``WIDTH - 1``
BYTES, FILTERS, HIDDEN = 6, 24, 16
SLAB = 256  #: chunks scored at a time

Params = dict[str, np.ndarray]


def chunks(text: str | None) -> np.ndarray:
    """All chunks of a text, as rows of bytes; the last one is padded with zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-(len(data) - WIDTH + 1) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - 1, np.uint8)
    padded[: len(data)] = data[: len(padded)]
    return sliding_window_view(padded, SPAN)[::CHUNK]


def _responses(p: Params, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in each chunk, and where it was."""
    embedded = p["bytes"][rows]
    windows = sliding_window_view(embedded, WIDTH, axis=1).reshape(-1, BYTES * WIDTH)
    found = (windows @ p["filters"]).reshape(len(rows), CHUNK, FILTERS)
    return found.max(1), found


def _hidden(p: Params, top: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum(top + p["filter_bias"], 0) @ p["hidden"] + p["hidden_bias"], 0)


def _pooled(features: np.ndarray) -> np.ndarray:
    return np.concatenate([features.mean(0), features.max(0)])


def score_texts(p: Params, texts: Sequence[str | None]) -> np.ndarray:
    """Probability of good quality for each text."""
    parts = [chunks(t) for t in texts]
    ends = np.cumsum([len(x) for x in parts])
    features = np.empty((ends[-1] if len(ends) else 0, HIDDEN), np.float32)
    waiting, count, at = [], 0, 0
    for i, part in enumerate(parts):
        for k in range(0, len(part), SLAB):
            waiting.append(part[k : k + SLAB])
            count += len(waiting[-1])
            last = i == len(parts) - 1 and k + SLAB >= len(part)
            if count >= SLAB or last:
                features[at : at + count] = _hidden(p, _responses(p, np.concatenate(waiting))[0])
                at, waiting, count = at + count, [], 0
    pooled = np.array([_pooled(features[e - len(x) : e]) for x, e in zip(parts, ends, strict=True)])
    if not len(pooled):
        return np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(pooled @ p["out"] + p["out_bias"], -30, 30).astype(float)))


def train(texts: Sequence[str | None], labels: Sequence[int], epochs: int = 12, per_text: int = 8, seed: int = 7) -> Params:
    """Fit the network by stochastic gradient descent (Adam) on labelled texts.

    In each epoch a text is represented by ``per_text`` of its chunks, drawn anew, so
    that long texts cost no more than short ones.  Same input, same network.
    """
    rng = np.random.default_rng(seed)
    f32 = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    p = {
        "bytes": f32(0.5, 256, BYTES),
        "filters": f32(0.3, BYTES * WIDTH, FILTERS),
        "filter_bias": np.zeros(FILTERS, np.float32),
        "hidden": f32(0.2, FILTERS, HIDDEN),
        "hidden_bias": np.full(HIDDEN, 0.1, np.float32),
        "out": f32(0.2, 2 * HIDDEN),
        "out_bias": np.zeros(1, np.float32),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    parts, y, step = [chunks(t) for t in texts], np.asarray(labels, np.float32), 0
    for _ in range(epochs):
        order = rng.permutation(len(parts))
        for k in range(0, len(order), 16):
            batch, step = order[k : k + 16], step + 1
            drawn = [parts[i][rng.permutation(len(parts[i]))[:per_text]] for i in batch]
            drawn = [_shortened(d, rng) if y[i] and rng.random() < 0.15 else d for i, d in zip(batch, drawn, strict=True)]
            for name, g in _gradients(p, drawn, y[batch]).items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p[name] -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return p


def _shortened(drawn: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The start of one chunk of a good text alone, as in a very short text: brevity is no fault."""
    short = drawn[:1].copy()
    short[:, rng.integers(16, 128) :] = 0
    return short


def _gradients(p: Params, drawn: list[np.ndarray], y: np.ndarray) -> Params:
    """Gradient of the mean log loss; only the strongest window of a filter gets a share of it."""
    rows = np.concatenate(drawn)
    top, found = _responses(p, rows)
    at = found.argmax(1)
    active = np.maximum(top + p["filter_bias"], 0)
    features = np.maximum(active @ p["hidden"] + p["hidden_bias"], 0)
    ends = np.cumsum([len(d) for d in drawn])
    pooled = np.array([_pooled(features[e - len(d) : e]) for d, e in zip(drawn, ends, strict=True)])
    error = (1 / (1 + np.exp(-(pooled @ p["out"] + p["out_bias"]))) - y) / len(y)
    to_features = np.zeros_like(features)
    for d, e, slope in zip(drawn, ends, error, strict=True):
        own = features[e - len(d) : e]
        to_features[e - len(d) : e] += slope * p["out"][:HIDDEN] / len(d)
        to_features[e - len(d) + own.argmax(0), np.arange(HIDDEN)] += slope * p["out"][HIDDEN:]
    to_features *= features > 0
    to_top = (to_features @ p["hidden"].T) * (active > 0)
    seen = rows[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(WIDTH)]
    windows = p["bytes"][seen].reshape(len(rows), FILTERS, -1)
    to_bytes = np.zeros_like(p["bytes"])
    shares = to_top[:, :, None] * p["filters"].T[None]
    np.add.at(to_bytes, seen.ravel(), shares.reshape(-1, BYTES))
    return {
        "bytes": to_bytes,
        "filters": np.einsum("cf,cfw->wf", to_top, windows),
        "filter_bias": to_top.sum(0),
        "hidden": active.T @ to_features,
        "hidden_bias": to_features.sum(0),
        "out": pooled.T @ error,
        "out_bias": error.sum(keepdims=True),
    }


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fixed third, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 600, max_chars: int = 40_000) -> Params:
    """Train on up to ``per_class`` documents of each label that are not held out.

    The sample is the rows with the smallest hashes among labelled texts of at most
    ``max_chars`` characters, which bounds what the driver gets.  Scores then follow
    the shares of the labels in the whole table.  Rows without a
    label, id or text are not used.  With one label only, or none, the network
    learns that constant or stays untrained.
    """
    known = labels.where("quality in (0, 1)").where(~held_out()).select("doc_id", "quality").distinct()
    short = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = [known.where(F.col("quality") == q).join(short.select("doc_id"), "doc_id").orderBy(*order).limit(per_class) for q in (0, 1)]
    sample = short.join(F.broadcast(picked[0].union(picked[1])), "doc_id").collect()
    sample.sort(key=lambda r: (r["doc_id"], r["text"]))
    model = train([r["text"] for r in sample], [r["quality"] for r in sample])
    shares = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    drawn = [sum(r["quality"] == q for r in sample) for q in (0, 1)]
    if all(drawn):  # the sample has more of the rarer label than the corpus
        model["out_bias"] += np.float32(np.log(shares[1] / shares[0] * drawn[0] / drawn[1]))
    return model


def score_quality(docs: DataFrame, model: Params) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row's whole text.

    An empty or missing text gets the score of an empty text; repeated rows get
    equal scores; only ``text`` influences a score.
    """
    return map_texts(docs, lambda texts: [score_texts(model, texts)], "score double")


def quality_of(model: Params, text: str = "text") -> Column:
    """The score of each text, as a column for filters and selections over rows with any other columns."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model, [t if isinstance(t, str) else None for t in texts]))

    return score(text)
