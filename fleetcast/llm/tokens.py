"""Token-id files: one concatenated id array per segment with compact document boundaries.

A token table is a folder of Parquet files whose rows are segments.  A segment holds
the ids of consecutive documents as one little-endian array, and where each document
ends as an Elias-Fano sequence (:mod:`fleetcast.llm.eliasfano`).  Documents are in
ascending ``doc_id`` order over parts and, within a part, over segments.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.batches import arrow_schema
from fleetcast.llm.eliasfano import EliasFano

SEGMENT_IDS = 1 << 20  #: a segment is closed once it holds this many ids
CACHE_WORDS = 800_000

SEPARATOR = "\x01"

#: ``start`` counts the ids of the part before the segment.
SEGMENTS = "part int, segment int, start long, id_bytes int, doc_ids array<long>, ids binary, ends binary"

#: These separate words for Python's ``split`` but not for tokenizers.
_ODD_SPACES = re.compile("[\x1c-\x1f]")
_SPACES = re.compile("[\t-\r ]+")


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    The ids of a text are then those of its words, so each distinct word is encoded
    once and kept.  Of more than ``CACHE_WORDS`` words, those met first are kept.
    """

    def __init__(self, tokenizer_file: str):
        # Executors already run a task per core; threads for a few new words cost more than they save.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.separator = self._ids(SEPARATOR)
        self.known: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.word_ends = np.zeros(self.tokenizer.get_vocab_size(), bool)  #: tokens that only stand at the end of a word
        if suffix:
            self.word_ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> np.ndarray:
        # The fast form gives the same ids and skips their offsets.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _codes(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word.

        Words of letters are encoded as one text and cut where tokens end a word.  The
        others, and all if that leaves a doubt, get a control character between them.
        """
        plain = [w for w in words if w.isalpha()] if self.word_ends.any() else []
        codes = {}
        if plain:
            ids = self._ids(" ".join(plain))
            cuts = np.flatnonzero(self.word_ends[ids]) + 1
            if len(cuts) == len(plain):  # one for each word
                codes = self._cut(plain, ids, [0, *cuts[:-1].tolist()], cuts.tolist())
        rest = [w for w in words if w not in codes]
        if rest:
            ids = self._ids(f" {SEPARATOR} ".join(rest))
            cuts = np.flatnonzero(ids == self.separator[0])
            if len(self.separator) > 1 or len(cuts) != len(rest) - 1:  # a word has that character
                return codes | {w: self._ids(w).tobytes() for w in rest}
            codes |= self._cut(rest, ids, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])
        return codes

    def _cut(self, words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> dict[str, bytes]:
        raw, size = ids.tobytes(), self.dtype.itemsize
        return {w: raw[a * size : b * size] for w, a, b in zip(words, starts, ends, strict=True)}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as bytes of :attr:`dtype`."""
        text = text or ""
        words = _SPACES.split(text) if _ODD_SPACES.search(text) else text.split()
        distinct = set(words)
        new = list(distinct.difference(self.known))
        codes = self._codes(new)
        if len(self.known) + len(new) <= CACHE_WORDS:
            self.known.update(codes)
            codes = self.known
        else:  # full of words met early, which are the frequent ones
            codes.update((w, self.known[w]) for w in distinct.difference(codes))
        return b"".join(map(codes.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every whole text of ``docs``, append ``end_id`` to each and write a token table.

    ``tokenizer_file`` must exist on every executor and hold a tokenizer that splits at
    white space.  Missing texts are empty and have just the end id.  Rows with equal ids
    stay side by side, ordered by text; rows without an id come first.
    """
    schema = arrow_schema(SEGMENTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
        size, part = encoder.dtype.itemsize, TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        segment, start, doc_ids, ids, ends, total = 0, 0, [], [], [], 0

        def close() -> pa.RecordBatch:
            row = [part, segment, start, size, doc_ids, b"".join(ids), EliasFano.encode(np.array(ends))]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                code = encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                ids.append(code)
                total += len(code) // size
                ends.append(total)
                if total >= SEGMENT_IDS:
                    yield close()
                    segment, start, doc_ids, ids, ends, total = segment + 1, start + total, [], [], [], 0
        if doc_ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token table, read from its files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    table = spark.read.schema(SEGMENTS).parquet(path)
    sizes = table.groupBy("part").agg(F.sum(F.octet_length("ids") / F.col("id_bytes")).cast("long").alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *(r["n"] for r in sizes)]).tolist(), strict=False))
    ddl = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema = arrow_schema(ddl)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                bounds = np.concatenate([[0], EliasFano(row["ends"]).values()])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [row["doc_ids"], before[row["part"]] + row["start"] + bounds[:-1], np.diff(bounds), sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return table.mapInArrow(decode, ddl)
