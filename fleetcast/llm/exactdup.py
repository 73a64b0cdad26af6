"""Exact duplicates by stateful streaming: one document of each text stays.

Documents arrive in deliveries.  Every delivery's fingerprints (digest of the normalised
text, identifier, place in the files) are stored and then run through a streaming
aggregate whose keyed state lives on disk (RocksDB) and never expires.  For each digest
the state retains the document that stays, with its place, and the number of documents
so far.  A stream that stops resumes from its checkpoint with its state.

What the state emits only grows: counts rise, and the document that stays moves towards
smaller ids.  So the newest state of a digest is the maximum and the minimum of all that
was emitted, and a batch that is repeated after a failure changes nothing.

Equal digests are hits, not yet duplicates: :func:`confirm` compares their full texts.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetcast.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Slots of the filter that lets texts of repeated digests pass; 64 slots fill one row of
#: the filter, so it has at most 2**18 rows.
SLOTS = 1 << 24

#: A digest shared by more than one in this many documents is joined by broadcast.
HOT_SHARE = 1000


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _place() -> Column:
    """Where a document lies: its file and its row there.  Needs rows read from Parquet files."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _first(identifier: str = "doc_id") -> Column:
    """Orders documents by id; those without one come last, in file order."""
    return F.struct(F.col(identifier).isNull().alias("unnamed"), F.col(identifier).alias("doc_id"), F.col("place"))


class StreamingDedup:
    """Exact deduplication of deliveries, with everything it keeps below ``root``.

    ``root`` is a folder that all executors can read.  ``digest`` maps a normalised text
    to its binary digest.
    """

    def __init__(self, spark: SparkSession, root: str, digest=sha256):
        self.spark, self.root, self.digest = spark, root.rstrip("/"), digest

    def add(self, docs: DataFrame, delivery: str) -> None:
        """Take in ``docs`` (``doc_id``, ``text``; read from Parquet files) as a new ``delivery``."""
        prints = docs.select("doc_id", self.digest(normalised(F.col("text"))).alias("digest"), _place().alias("place"))
        prints.write.parquet(f"{self.root}/fingerprints/delivery={delivery}")
        self._run()

    def _run(self) -> None:
        """Stream new fingerprints through the keyed state."""
        # A session of its own, as the state store is chosen by a session's settings.
        session = self.spark.newSession()
        session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        # Else every state partition reserves 4 MB of disk before it holds anything.
        session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
        stream = session.readStream.schema(self.fingerprints().schema).parquet(f"{self.root}/fingerprints")
        state = stream.groupBy("digest").agg(F.min(_first()).alias("first"), F.count(F.lit(1)).alias("n"))
        writer: DataStreamWriter = state.writeStream.outputMode("update").option("checkpointLocation", f"{self.root}/checkpoint")
        emitted = f"{self.root}/state"
        query = writer.foreachBatch(lambda batch, _: batch.write.mode("append").parquet(emitted)).trigger(availableNow=True).start()
        query.awaitTermination()

    def fingerprints(self) -> DataFrame:
        """All documents taken in so far: ``doc_id``, ``digest``, ``place`` and ``delivery``."""
        return self.spark.read.parquet(f"{self.root}/fingerprints")

    def groups(self) -> DataFrame:
        """Every digest with ``first``, the document that stays, and ``n``, its number of documents."""
        emitted = self.spark.read.parquet(f"{self.root}/state")
        return emitted.groupBy("digest").agg(F.min("first").alias("first"), F.max("n").alias("n"))

    def classes(self, docs: DataFrame) -> DataFrame:
        """One row for each document: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

        ``docs`` are all documents taken in, for the comparison of full texts.
        """
        groups = stored(self.groups(), "digest-groups")
        rows = _with_group(self.fingerprints().select("doc_id", "digest", "place"), groups)
        apart = stored(confirm(docs, stored(rows.where("n > 1"), "hits"), self.digest), "digest-clashes")
        if not apart.isEmpty():
            rows = rows.join(apart.select("place", F.struct("first", "n").alias("own")), "place", "left")
            rows = rows.withColumns({"first": F.coalesce("own.first", "first"), "n": F.coalesce("own.n", "n")})
        kept = F.col("place") == F.col("first.place")
        return rows.select("doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), kept.alias("kept"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with their digest's ``first`` and ``n``.

    Digests that hold more than a thousandth of all rows are fewer than a thousand, so
    their groups are broadcast and no task gets all rows of such a digest.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * HOT_SHARE > total
    near = rows.join(F.broadcast(groups.where(hot).withColumnRenamed("n", "many")), "digest", "left")
    common = near.where("many is not null").withColumnRenamed("many", "n")
    rest = near.where("many is null").drop("first", "many").join(groups.where(~hot), "digest")
    return common.unionByName(rest)


def confirm(docs: DataFrame, hits: DataFrame, digest=sha256) -> DataFrame:
    """The documents of ``hits`` whose digest also belongs to a different text.

    Returns ``place`` with ``first`` and ``n`` of the documents that truly have the same
    text.  The smallest and the largest text of a digest are equal only if all are, so the
    comparison is an aggregate that every task begins on its own rows, and a text with
    very many copies is sent once by each task.  Texts of other documents are sifted out
    while they are read, by a filter of fixed size over the hits' places.
    """
    slot = lambda place: F.pmod(F.xxhash64(place), F.lit(SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot(F.col("place")) % 64).cast("int"))
    sieve = hits.groupBy(F.floor(slot(F.col("place")) / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    texts = docs.select("doc_id", "text", _place().alias("place")).withColumn("slot", slot(F.col("place")))
    texts = texts.join(F.broadcast(sieve), F.floor(F.col("slot") / 64) == F.col("word")).where(F.getbit("bits", (F.col("slot") % 64).cast("int")) == 1)
    texts = texts.select("doc_id", "place", normalised(F.col("text")).alias("body"))
    texts = texts.withColumn("digest", digest(F.col("body")))
    spread = texts.groupBy("digest").agg(F.min("body").alias("least"), F.max("body").alias("most"))
    clashing = stored(spread.where("least != most").select("digest"), "clashing-digests")
    apart = texts.join(clashing, "digest")
    own = apart.groupBy("digest", "body").agg(F.min(_first()).alias("first"), F.count(F.lit(1)).alias("n"))
    return apart.join(own, ["digest", "body"]).select("place", "first", "n")
