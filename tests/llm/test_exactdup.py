"""Exact duplicates over several deliveries, against a brute-force grouping."""

from __future__ import annotations

import re
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from fleetcast.llm.exactdup import StreamingDedup, sha256

# Made-up texts: odd white space, missing and empty ones, repeats and missing ids.
TEXTS = ["a b", "a \n b", "a b ", " a b", None, "", " ", " ", "x" * 50_000, "x" * 50_000, "A b", "a\tb", "é", "é"]
SCHEMA = "doc_id long, text string, digest string, n long, place string"


def _expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    keep = {k: min(v, key=lambda i: (i is None, i or 0)) for k, v in groups.items()}
    return sorted(((i, keep[k], len(v)) for k, v in groups.items() for i in v), key=str), len(groups)


def _check(spark, digest):
    base = tempfile.mkdtemp(prefix="exactdup-")
    deliveries = [[(100 - i, t) for i, t in enumerate(TEXTS)], [(i, t) for i, t in enumerate(TEXTS[:9])], [(None, "a b"), (None, "new"), (None, "new")]]
    dedup, taken = StreamingDedup(spark, f"{base}/store", digest), []
    for k, rows in enumerate(deliveries):
        spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).write.parquet(f"{base}/docs/part={k}")
        dedup = StreamingDedup(spark, f"{base}/store", digest)  # a restart
        dedup.add(spark.read.parquet(f"{base}/docs/part={k}"), str(k))
        taken += rows
        found = dedup.classes(spark.read.parquet(f"{base}/docs")).collect()
        expected, texts = _expected(taken)
        assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=str) == expected
        assert sum(r["kept"] for r in found) == texts


def test_classes_equal_brute_force(spark):
    _check(spark, sha256)


def test_equal_digests_of_different_texts_stay_apart(spark):
    _check(spark, lambda text: F.substring(sha256(text), 1, 0))


def test_no_documents(spark):
    base = tempfile.mkdtemp(prefix="exactdup-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{base}/docs")
    dedup = StreamingDedup(spark, f"{base}/store")
    dedup.add(spark.read.parquet(f"{base}/docs"), "0")
    assert dedup.classes(spark.read.parquet(f"{base}/docs")).count() == 0
