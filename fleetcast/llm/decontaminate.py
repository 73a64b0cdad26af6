"""Find benchmark passages in documents, also when they are paraphrased.

1. Word frequencies over all documents weigh the words of the benchmark (TF-IDF).
2. A randomised singular value decomposition of the benchmark's TF-IDF rows, computed
   where they lie, gives a latent space.
3. Passages of all documents are projected into it; those whose cosine with an item, or
   with a part of a long one, is high enough are candidates.  Short items are sought among
   shorter passages.
4. A candidate counts if it keeps most of the item's words in order (longest common
   subsequence) and most of its answer, the rarest words.  Short items must be there word
   for word, as a few common words in order mean nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import arrow_schema
from fleetcast.llm.words import hash_words

HALF = 16  #: words in half a passage; passages overlap by half
SHORT_HALVES = {5: 4, 11: 8}  #: the same for items of at most so many words
LONG_WORDS, PART_WORDS = 64, 48  #: items above the first number are sought by parts of at most the second
LEAST_WORDS = 4  #: items below this match nothing, as their words stand together everywhere
ITEM_BLOCK, BLOCK_WORDS = 1024, 32_768  #: items, and words in them, searched for at a time; they bound what executors get
SLOT_BITS = 22  #: the table that finds vocabulary words has an entry for each value of so many leading bits
OVERSAMPLING = 32


class Vocabulary:
    """The distinct words of some benchmark items, found by hash."""

    def __init__(self, items: list[np.ndarray]):
        self.words = np.unique(np.concatenate(items)) if items else np.zeros(0, np.uint64)

    def finder(self) -> np.ndarray:
        """Table from slot to the number of its first word, -1 where there is none."""
        table = np.full(1 << SLOT_BITS, -1, np.int32)
        slots, first = np.unique(self.words >> np.uint64(64 - SLOT_BITS), return_index=True)
        table[slots.astype(np.int64)] = first
        return table

    def find(self, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Word numbers, -1 for words that are not in the vocabulary."""
        at = table[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        later = np.flatnonzero((at >= 0) & (self.words[at] < hashes))  # perhaps another word of the slot
        at[later] = np.minimum(np.searchsorted(self.words, hashes[later]), len(self.words) - 1)
        return np.where((at >= 0) & (self.words[at] == hashes), at, -1)


def _passages(words: np.ndarray, at: np.ndarray, size: int = HALF) -> tuple[np.ndarray, np.ndarray]:
    """Half passage of every word of a batch, and the first half passage of every text."""
    halves = -(-np.diff(at) // size)
    first = np.concatenate([[0], np.cumsum(halves)])
    text = np.repeat(np.arange(len(halves)), np.diff(at))
    return first[text] + (np.arange(len(words)) - at[text]) // size, first


def word_weights(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, float]:
    """Inverse document frequency of the vocabulary's words over half passages of all texts, and of an unseen word."""
    ddl = "word long, n long"
    schema = arrow_schema(ddl)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen, total = vocabulary.finder(), np.zeros(len(vocabulary.words) + 1, np.int64), 0
        for batch in batches:
            words, at = hash_words(batch.column("text").to_pylist())
            half, first = _passages(words, at)
            grid = np.full((int(first[-1]), HALF), -1, np.int32)  # a row for each half passage
            grid[half, np.arange(len(words)) - np.searchsorted(half, half)] = vocabulary.find(table, words)
            grid.sort(axis=1)
            fresh = grid >= 0
            fresh[:, 1:] &= grid[:, 1:] != grid[:, :-1]
            seen += np.bincount(grid[fresh], minlength=len(seen))
            total += int(first[-1])
        seen[-1] = total
        kept = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(seen[kept])], schema=schema)

    counts = np.zeros(len(vocabulary.words) + 1)
    for row in docs.select("text").mapInArrow(count, ddl).groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    total = counts[-1] + 1
    return np.log(total / (counts[:-1] + 1)).astype(np.float32) + 0.01, float(np.log(total)) + 0.01


def latent_space(items: DataFrame, weights: np.ndarray, rank: int, seed: int = 3) -> np.ndarray:
    """Leading right singular vectors (words x rank) of the TF-IDF rows ``A`` of ``items``.

    ``items`` has arrays ``words`` of places in the vocabulary, whose words weigh ``weights``.

    The executors sum ``A' (A R)`` for a random ``R``; that one product is enough to
    approximate the positive semidefinite ``A' A`` and its eigenvectors.  With a rank of
    the number of items, the space holds every item whole.
    """
    width = min(rank + OVERSAMPLING, len(weights))
    random = lambda: np.random.default_rng(seed).standard_normal((len(weights), width), np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test, total = random(), np.zeros((len(weights), width), np.float32)
        for batch in batches:
            for words in batch.column("words").to_pylist():
                found, counts = np.unique(words, return_counts=True)
                row = counts * weights[found]
                row = row / max(1e-9, float(np.linalg.norm(row)))
                total[found] += np.outer(row, row @ test[found])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = items.select("words").mapInArrow(sketch, "part binary").rdd.map(lambda r: np.frombuffer(r["part"], np.float32))
    product = parts.treeReduce(np.add).reshape(len(weights), width).astype(float)
    core = random().T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-6 * max(values.max(initial=0), 1e-12)
    left, size, _ = np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return left[:, size > 1e-6][:, :rank].astype(np.float32)


def _projected(passages: np.ndarray, last: np.ndarray, word: np.ndarray, ends: np.ndarray, space: np.ndarray, size: int) -> np.ndarray:
    """Latent vectors of passages: the sums of their known words, over one half or two."""
    halves = np.union1d(passages, passages[~last[passages]] + 1)
    at = ends[halves][:, None] + np.arange(size)
    words = np.where(at < ends[halves + 1][:, None], word[np.minimum(at, len(word) - 1)], -1)
    sums = space[words].sum(1)  # unknown words find the zeros at the end
    own = np.searchsorted(halves, passages)
    return sums[own] + np.where(last[passages, None], 0, sums[np.minimum(own + 1, len(halves) - 1)])


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits of an integer."""
    places = defaultdict(int)
    for i, w in enumerate(item.tolist()):
        places[w] |= 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text.tolist():
        if w in places:
            hit = row & places[w]
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _holds(text: np.ndarray, item: np.ndarray) -> bool:
    """Whether ``text`` holds all words of ``item`` next to each other."""
    if len(text) < len(item):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(text, len(item)) == item).all(1).any())


def _half(n: int) -> int:
    """Words in half a passage, for an item of ``n`` words."""
    return next((half for most, half in SHORT_HALVES.items() if n <= most), HALF)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items long enough to be sought, with their words, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        words = hash_words([row["text"]])[0]
        if len(words) < LEAST_WORDS:
            continue
        if block and (len(block) == ITEM_BLOCK or size + len(words) > BLOCK_WORDS):
            yield block
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words)
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.4, least_order: float = 0.7, least_answer: float = 0.6) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold a passage of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``cosine`` of the best passage, ``order_share`` (of
    the item's words kept in order) and ``answer_share`` (of its rarest third).  A
    document appears once for each item it holds.  Items of fewer than ``LEAST_WORDS`` words
    match nothing, those of fewer than 12 only word for word; repeated items are all
    reported, texts without words hold nothing.
    """
    ddl = "doc_id long, item_id long, cosine double, order_share double, answer_share double"
    found = [_search(docs, block, (least_cosine, least_order, least_answer), ddl) for block in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], ddl)


def _search(docs: DataFrame, listed: list[tuple[int, np.ndarray]], least: tuple[float, float, float], ddl: str) -> DataFrame:
    """Matches of one block of items."""
    least_cosine, least_order, least_answer = least
    vocabulary = Vocabulary([words for _, words in listed])
    weights, unseen = word_weights(docs, vocabulary)
    known = [np.searchsorted(vocabulary.words, words) for _, words in listed]
    split = lambda k: np.array_split(k, -(-len(k) // PART_WORDS) if len(k) > LONG_WORDS else 1)
    parts = [(i, part) for i, k in enumerate(known) for part in split(k)]
    rows = docs.sparkSession.createDataFrame(pa.table({"words": [part.tolist() for _, part in parts]}))
    space = (latent_space(rows, weights, len(parts)) * weights[:, None]).astype(np.float32)
    space = np.vstack([space, np.zeros_like(space[:1])])
    # For each passage length: the vectors of the items, or of their parts, and whose they are.
    sought = {}
    for half in sorted({_half(len(k)) for k in known}):
        own = [(i, part) for i, part in parts if _half(len(known[i])) == half]
        targets = np.array([space[part].sum(0) for _, part in own])
        targets = (targets / np.maximum(np.linalg.norm(targets, axis=1), 1e-9)[:, None]).astype(np.float32)
        sought[half] = targets, [i for i, _ in own]
    rarest = lambda k: sorted(set(k.tolist()), key=lambda w: (-weights[w], w))
    answers = [frozenset(rarest(k)[: max(1, len(set(k.tolist())) // 3)]) for k in known]
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, space, sought, known, answers))
    ids, schema = [item_id for item_id, _ in listed], arrow_schema(ddl)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, space, sought, known, answers = model.value
        table = vocabulary.finder()
        for batch in batches:
            words, at = hash_words(batch.column("text").to_pylist())
            word, best = vocabulary.find(table, words), {}
            squares = np.where(word >= 0, weights[word], unseen) ** 2
            for size, (targets, owner) in sought.items():
                half, first = _passages(words, at, size)
                count = int(first[-1])
                inside = np.bincount(half, np.where(word >= 0, squares, 0), count + 1)
                whole = np.bincount(half, squares, count + 1)
                last = np.zeros(count + 1, bool)  # halves that no other half of the same text follows
                last[first[1:] - 1] = True
                pair = lambda x: x[:-1] + np.where(last[:-1], 0, x[1:])
                whole = np.sqrt(np.maximum(pair(whole), 1e-9))
                # The share of known words bounds the cosine, so many passages need no projection.
                near = np.flatnonzero(pair(inside) >= (least_cosine * whole) ** 2)
                ends = np.searchsorted(half, np.arange(count + 2))
                for part in np.array_split(near, len(near) // 2048 + 1):
                    vectors = _projected(part, last, word, ends, space, size)
                    for k, target in np.argwhere(vectors @ targets.T >= least_cosine * whole[part, None]).tolist():
                        i = owner[target]
                        text, n = int(np.searchsorted(first, part[k], side="right")) - 1, len(known[i])
                        around = word[max(at[text], ends[part[k]] - n) : min(at[text + 1], ends[part[k]] + 2 * size + n)]
                        answer = len(answers[i].intersection(around.tolist())) / len(answers[i])
                        if answer < least_answer or best.get((text, i), (0, 0, 0))[1] == 1:
                            continue
                        order = common_subsequence(known[i], around) / n if size == HALF else float(_holds(around, known[i]))
                        if order >= least_order:
                            cosine = min(1.0, float(vectors[k] @ targets[target]) / whole[part[k]])
                            best[text, i] = max(best.get((text, i), (0, 0, 0)), (cosine, order, answer))
            doc_ids = batch.column("doc_id").to_pylist()
            rows = [(doc_ids[t], ids[i], *scores) for (t, i), scores in best.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, ddl)
