"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Every source gets a target number of words.  Blocks of ``BLOCK_WORDS`` words are dealt to
the sources, and then to each source's shards, by the highest quotients
``amount / (2 * blocks so far + 1)``.  In a shard the documents lie in seeded order, cut
into blocks; the shard's quota takes those blocks in order, starting over when all of
them are taken.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import stored

BLOCK_WORDS = 32
SHARD_WORDS = 1_000_000  #: expected words of a shard
MOST_REPEATS = 3

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``, one row per source).

    Sources in code point order, null last, weigh 1, 2, 3 and so on again; all sizes
    together are shared by weight.  A target stops at ``most_repeats`` times its
    source's size and the excess goes to the others by weight, until none is above.
    A source is full once the share per weight reaches its size per weight, so the
    sources fill in that order and one ordered pass finds the final share.
    """
    everything = Window.partitionBy()
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(by_source) - 1) % 3 + 1).withColumn("most", most_repeats * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = weighed.withColumn("share", rest / left).withColumn("place", F.row_number().over(filling))
    first_open = F.when(F.col("share") * F.col("weight") <= F.col("most"), F.struct("place", "share"))
    share = F.min(first_open).over(everything)["share"]
    target = F.least(F.col("most").cast("double"), F.coalesce(share, F.lit(0.0)) * F.col("weight"))
    return shared.withColumn("target", target).select("source", "source_size", "target")


def apportion(parts: DataFrame, amount: str, seats: Column, within: list[str], order: list[Column]) -> DataFrame:
    """Add ``quota``: whole blocks for each part by Sainte-Laguë, ``seats`` in all for each ``within``.

    Quotients well above the last one that counts need no list: with n parts, a part's
    blocks lie between its rounded shares of ``seats - n`` and of ``seats + n``.  Only the
    quotients between are ranked, at most a few for each part.  Parts without any amount
    get no blocks, also when no part has one.
    """
    group = Window.partitionBy(*within)
    share = lambda n: F.try_divide(F.col(amount), F.sum(amount).over(group)) * n
    n = F.count(F.lit(1)).over(group)
    low = F.greatest(F.floor(share(seats - n)), F.lit(0)).cast("long")
    high = F.ceil(share(seats + n)).cast("long")
    ranged = parts.withColumn("low", F.coalesce(low, F.lit(0))).withColumn("high", F.greatest(F.coalesce(high, F.lit(0)), "low"))
    ranged = ranged.withColumn("open", seats - F.sum("low").over(group))
    listed = ranged.withColumn("next", F.explode(F.sequence("low", "high")))
    best = group.orderBy(F.desc(F.col(amount) / (2 * F.col("next") + 1)), *order, "next")
    won = listed.withColumn("won", (F.row_number().over(best) <= F.col("open")) & (F.col("next") < F.col("high")) & (F.col(amount) > 0))
    return won.groupBy(*parts.columns).agg((F.min("low") + F.count_if("won")).alias("quota"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``taken``,
    repeats counted.  ``taken`` is a number of whole passes over the document and then
    its first words, and never above ``MOST_REPEATS`` times ``size``.  Missing texts have
    no words, rows without a source form a source, a source without words gives none, and
    the same input gives the same mix.
    """
    return _taken(docs, seed).select("doc_id", "size", "source_size", "target", "taken")


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _taken(docs: DataFrame, seed: int) -> DataFrame:
    """:func:`mix_sources` with the ``source`` and a ``text_key``, which tell rows without an id apart."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = _text_key(F.col("text"))
    place = F.xxhash64(F.coalesce(F.col("doc_id"), key), F.lit(seed))
    sized = docs.select("doc_id", "source", words.alias("size"), key.alias("text_key"), place.alias("place"))
    sized = stored(sized, "document-sizes")  # the texts are read once
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    total = F.sum("source_size").over(Window.partitionBy())
    sources = sources.withColumn("seats", F.round(total / BLOCK_WORDS).cast("long")).select("source", "source_size", "target", "seats")
    sources = apportion(sources, "target", F.col("seats"), [], [F.col("source").asc_nulls_last()]).withColumnRenamed("quota", "source_blocks")
    shards = F.ceil(F.col("source_size") / SHARD_WORDS)
    sources = sources.withColumn("shards", F.greatest(shards, F.lit(1)))
    same_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    rows = sized.alias("d").join(sources.alias("s"), same_source).select(
        "d.*", "source_size", "target", "source_blocks", F.pmod(F.xxhash64("place"), "shards").alias("shard")
    )
    shard_sizes = rows.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shard_sizes, "shard_size", F.col("source_blocks"), ["source"], [F.col("shard")])
    same_shard = F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.shard") == F.col("q.shard"))
    dealt = rows.alias("r").join(quotas.alias("q"), same_shard).select("r.*", "shard_size", "quota")
    ahead = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    take = F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * MOST_REPEATS)
    passes = F.coalesce(F.floor(F.try_divide(take, F.col("shard_size"))), F.lit(0))
    rest = take - passes * F.col("shard_size") - F.coalesce(F.sum("size").over(ahead), F.lit(0))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))
    return dealt.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "text_key")


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs`` with the texts that :func:`mix_sources` takes.

    A document is there once for each whole pass and once more with its first words, if
    part of it is taken; ``n_chars``, where there is such a column, follows the text.
    Rows that agree in id, source and text, also those without an id, share evenly what
    the mix takes of them.
    """
    key = ["doc_id", "source", "text_key"]
    counts = _taken(docs, seed).groupBy(*key).agg(F.first("size").alias("size"), F.round(F.avg("taken")).cast("long").alias("taken"))
    counts = counts.where("taken > 0").alias("mix")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")).alias("row")
    text = F.col("row.doc.text")
    same = F.col("row.doc.doc_id").eqNullSafe(F.col("mix.doc_id")) & F.col("row.doc.source").eqNullSafe(F.col("mix.source"))
    joined = rows.join(counts, same & (_text_key(text) == F.col("mix.text_key")))
    last = F.ceil(F.try_divide(F.col("mix.taken"), F.col("mix.size"))) - 1
    passes = joined.select("row.doc", "mix.size", "mix.taken", F.explode(F.sequence(F.lit(0), last)).alias("pass"))
    part = F.col("taken") - F.col("size") * F.col("pass")
    words = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.when(part < F.col("size"), F.array_join(F.slice(words, F.lit(1), part.cast("int")), "")).otherwise(F.col("doc.text"))
    mixed = passes.select("doc", cut.alias("cut"))
    made = {"text": F.col("cut"), "n_chars": F.length("cut").cast("long")}
    return mixed.select(*[made.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])
