"""Delete stretches of text that repeat earlier ones, to the exact word.

A word goes if it lies in a window of ``LEAST_WORDS`` words that occurs earlier, wherever
lines begin and end.  Texts are winnowed: of every ``NEIGHBOURS`` neighbouring words the one
with the smallest hash is selected, so that each window contains a selected run of
``RUN_WORDS`` words, and equal windows select the same one.  Windows that select the same run
lie side by side and form a range.

* A range that occurs earlier as a whole goes as a whole.
* A first range whose run no other range selects repeats nowhere, so it stays.
* Only the windows of other first ranges are hashed one by one.

No step joins rows to their copies: first ranges and first windows come out of aggregates
with their places, and what is missing of a text's windows are the repeats.  Words are
hashed and winnowed in numpy, a few hundred texts at a time; all else is DataFrame functions.

Rows are not filtered by what is computed from arrays: Spark would move such a filter below
the columns that lambdas look into, and compute those anew for every element.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import arrow_schema
from fleetcast.llm.storage import stored
from fleetcast.llm.words import UNSPACED, RunHashes, hash_words, mix

LEAST_WORDS = 50
NEIGHBOURS = 32  #: a power of two
RUN_WORDS = LEAST_WORDS - NEIGHBOURS + 1
PLACE = np.uint64((1 << 28) - 1)  #: bits of a word's place; the others hold its hash
SLAB_TEXTS = 500  #: texts hashed at a time
WORD = r"[^\x20\x09-\x0D]+"


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the hashes of all their words and each text's first word."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLAB_TEXTS):
            part = batch.slice(at, SLAB_TEXTS)
            yield part, *hash_words(part.column("text").to_pylist(), UNSPACED, fold_case=False)


def _ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``low`` and ``high``: first and last starts of windows that select the same run.

    ``run`` and ``span`` are hashes of the run and of all words of the range.  One more range
    marks the end of each text that has windows; it starts at their number.
    """
    ddl = "doc_id long, low int, high int, run long, span long"
    schema = arrow_schema(ddl)

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, at in _slabs(batches):
            ids = part.column("doc_id").to_numpy()
            counts = np.maximum(np.diff(at) - LEAST_WORDS + 1, 0)
            least = words & ~PLACE | np.arange(len(words), dtype=np.uint64)
            width = 1
            while width < NEIGHBOURS:
                least[:-width] = np.minimum(least[:-width], least[width:])
                width *= 2
            starts = np.repeat(at[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            picked = least[starts]
            # Starts of different texts are never neighbours, as texts end with starts of no window.
            first = np.flatnonzero(np.append(True, (picked[1:] != picked[:-1]) | (np.diff(starts) != 1))[: len(starts)])
            low, high = starts[first], starts[np.append(first[1:], len(starts))[: len(first)] - 1]
            place, hashes = (picked[first] & PLACE).astype(np.int64), RunHashes(words)
            text = np.searchsorted(at, low, side="right") - 1
            ending = np.flatnonzero(counts)
            own = mix(ids[ending].astype(np.int64).view(np.uint64)).view(np.int64)  # another one for each text
            columns = [
                np.append(ids[text], ids[ending]), np.append(low - at[text], counts[ending]), np.append(high - at[text], counts[ending]),
                np.append(hashes.of(place, place + RUN_WORDS), own), np.append(hashes.of(low, high + LEAST_WORDS), own),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type, safe=False) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(winnow, ddl)


def _windows(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``key``, a hash of its words, of the windows that start in the ranges ``open``."""
    ddl = "doc_id long, start int, key long"
    schema = arrow_schema(ddl)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, at in _slabs(batches):
            ranges = part.column("open")
            text = np.repeat(np.arange(part.num_rows), ranges.value_lengths().to_numpy())
            low, high = (ranges.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            counts = high - low + 1
            start = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            text = np.repeat(text, counts)
            place = at[text] + start
            columns = [part.column("doc_id").to_numpy()[text], start, RunHashes(words).of(place, place + LEAST_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type, safe=False) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return texts.select("doc_id", "text", "open").mapInArrow(hashed, ddl)


def repeated_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``drop``, the ``start`` and ``end`` (exclusive) of stretches of words that repeat earlier ones.

    ``drop`` is null for texts without repeats; texts without any window have no row.  Earlier means a smaller ``doc_id``, or further up in the same text.  Needs ``doc_id``
    without repeats and nulls.
    """
    firsts = _ranges(docs).groupBy("span").agg(F.min(F.struct("doc_id", "low", "high", "run")).alias("first")).select("first.*")
    alone = firsts.groupBy("run").agg(*[F.min(c).alias(c) for c in ("doc_id", "low", "high")], F.count(F.lit(1)).alias("n")).where("n = 1")
    # A range as one number: arrays of numbers are compared by hash.
    code = (F.col("low").cast("long") * (1 << 32) + F.col("high")).alias("code")
    both = firsts.select("doc_id", code, F.lit(False).alias("alone")).union(alone.select("doc_id", code, F.lit(True)))
    listed = lambda which: F.collect_list(F.when(which, F.col("code")))
    texts = both.groupBy("doc_id").agg(listed(~F.col("alone")).alias("firsts"), listed(F.col("alone")).alias("kept"))
    ranges = lambda codes: F.transform(codes, lambda c: F.struct(F.shiftright(c, 32).cast("int").alias("low"), c.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("high")))
    texts = stored(texts.select("doc_id", ranges("kept").alias("kept"), ranges(F.array_except("firsts", "kept")).alias("open")), "first-ranges")

    opened = texts.where("size(open) > 0").select("doc_id", "open")
    windows = _windows(docs.select("doc_id", "text").join(opened, "doc_id"))
    single = windows.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    single = single.groupBy("doc_id").agg(F.collect_list(F.struct(F.col("start").alias("low"), F.col("start").alias("high"))).alias("single"))

    # What lies between the ranges that stay repeats earlier text.
    nothing = F.array().cast("array<struct<low:int,high:int>>")
    kept = texts.join(single, "doc_id", "left").select("doc_id", F.sort_array(F.concat("kept", F.coalesce("single", nothing))).alias("kept"))
    after = lambda k: F.when(k > 0, F.get("kept", k - 1)["high"] + 1).otherwise(0)
    between = F.transform("kept", lambda r, k: F.struct(after(k).alias("low"), (r["low"] - 1).alias("high")))
    again = kept.select("doc_id", F.filter(between, lambda r: r["low"] <= r["high"]).alias("again"))
    # Windows that overlap or touch make one stretch.
    opens = F.filter("again", lambda r, k: (k == 0) | (r["low"] - F.get("again", k - 1)["high"] > LEAST_WORDS))
    closes = F.filter("again", lambda r, k: F.coalesce(F.get("again", k + 1)["low"] - r["high"] > LEAST_WORDS, F.lit(True)))
    drop = F.zip_with(opens, closes, lambda a, b: F.struct(a["low"].alias("start"), (b["high"] + LEAST_WORDS).alias("end")))
    return again.select("doc_id", F.when(F.size("again") > 0, drop).alias("drop"))


def _seam(before: Column, after: Column) -> Column:
    """The space left where words go: whole lines take one line end along, parts of lines one space."""
    breaks = lambda gap: F.contains(gap, F.lit("\n"))
    lines = F.concat(F.regexp_extract(before, r"(?s)^.*\n", 0), F.regexp_replace(after, r"^[^\n]*\n", ""))
    return F.when(breaks(before) & breaks(after), lines).when(breaks(after), after).otherwise(before)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Each document without the stretches of at least ``LEAST_WORDS`` words that repeat earlier text.

    Returns ``doc_id``, ``text`` and ``n_dropped``, the number of lines that lost words.
    Lines without any words left go as a whole.  A missing text stays missing, a text all
    of whose words go becomes empty.  Rows without an id stay as they are.
    """
    texts = docs.select("doc_id", "text")
    # Both joins with the texts read them alike, so they share one shuffle.
    named = texts.where("doc_id is not null")
    joined = named.join(repeated_words(named), "doc_id", "left")
    joined = joined.unionByName(texts.where("doc_id is null").withColumn("drop", F.lit(None).cast(joined.schema["drop"].dataType)))
    # Line ends around the text make its first and last lines like all others.
    framed = F.when(F.col("drop").isNotNull(), F.concat(F.lit("\n"), "text", F.lit("\n")))
    split = joined.select("*", F.regexp_extract_all(framed, F.lit(WORD), F.lit(0)).alias("words"), F.split(framed, WORD).alias("gaps"))

    def kept(start: Column, end: Column) -> Column:
        """Words from ``start`` to ``end`` with the gaps between them."""
        pairs = F.zip_with(F.slice("words", start + 1, end - start), F.slice("gaps", start + 2, end - start - 1), lambda w, g: F.concat(w, F.coalesce(g, F.lit(""))))
        return F.when(start < end, F.array_join(pairs, "")).otherwise("")

    def piece(x: Column, k: Column) -> Column:
        """What is left of a dropped stretch and the words after it."""
        stop = F.coalesce(F.get("drop", k + 1)["start"], F.size("words"))
        return F.concat(_seam(F.get("gaps", x["start"]), F.get("gaps", x["end"])), kept(x["end"], stop))

    def lines(x: Column, k: Column) -> Column:
        """Lines of a dropped stretch that no stretch before it has touched."""
        fresh = F.when(k > 0, F.get("drop", k - 1)["end"]).otherwise(0)
        breaks = lambda start, end: F.size(F.filter(F.slice("gaps", start + 1, end - start), lambda g: F.contains(g, F.lit("\n"))))
        return breaks(x["start"] + 1, x["end"]) + F.when(breaks(fresh, x["start"] + 1) > 0, 1).otherwise(0)

    first = F.get("drop", F.lit(0))["start"]
    head = F.when(first > 0, F.concat(F.get("gaps", F.lit(0)), kept(F.lit(0), first))).otherwise("")
    tail = F.when(F.get("drop", F.size("drop") - 1)["end"] < F.size("words"), F.get("gaps", F.size("words"))).otherwise("")
    rest = F.concat(head, F.array_join(F.transform("drop", piece), ""), tail)
    count = F.aggregate(F.transform("drop", lines), F.lit(0), lambda total, n: total + n)
    cut = split.select("doc_id", "text", rest.alias("rest"), F.coalesce(count, F.lit(0)).cast("long").alias("n_dropped"))
    text = F.when(F.col("rest").isNull(), F.col("text")).otherwise(F.substring("rest", F.lit(2), F.length("rest") - 2))
    return cut.select("doc_id", text.alias("text"), "n_dropped")
