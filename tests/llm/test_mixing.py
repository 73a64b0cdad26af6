"""Mixing: sources without words, clashing column names, and plain apportionment."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetcast.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, taken long, mix string, n_chars long"


def _docs(spark, rows):
    """Made-up documents with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, s, 5, 6, "kept", None) for i, t, s in rows], SCHEMA)


def test_sources_without_words_give_none(spark):
    rows = [(i, "a few made up words " * 20, "full") for i in range(30)] + [(40, None, "empty"), (41, " \n", "empty")]
    docs = _docs(spark, rows)
    taken = {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}
    assert len(taken) == 32 and taken[40]["size"] == taken[41]["taken"] == 0 and taken[40]["target"] == 0
    assert sum(r["taken"] for r in taken.values()) > 0
    assert {r["source"] for r in mixing.mixed_documents(docs).select("source").collect()} == {"full"}
    nothing = docs.where("source = 'empty'")
    assert [r["taken"] for r in mixing.mix_sources(nothing).collect()] == [0, 0]
    assert mixing.mixed_documents(nothing).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0 and mixing.mixed_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_stay_in_the_mix(spark):
    rows = [(None if i % 3 else i, f"text {i % 7} " * (40 + i % 7), "ab"[i % 2]) for i in range(60)]
    docs = _docs(spark, rows)
    mixed = mixing.mixed_documents(docs)
    words = mixed.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    expected = mixing.mix_sources(docs).agg(F.sum("taken")).first()[0]
    assert abs(words - expected) <= 60
    assert mixed.columns == docs.columns
    assert mixed.select("mix", "size", "taken").distinct().collect() == [("kept", 5, 6)]
    assert mixed.where("doc_id is null").count() > 0 and mixed.where("n_chars != length(text)").count() == 0


def test_quotas_are_those_of_the_highest_quotients(spark):
    r = random.Random(2)
    for seats in (0, 1, 7, 200):
        amounts = [r.choice([0, 1, 3, 50, 999]) for _ in range(12)]
        parts = spark.createDataFrame(list(enumerate(amounts)), "part long, amount long")
        dealt = mixing.apportion(parts, "amount", F.lit(seats), [], [F.col("part")]).collect()
        quota = [0] * 12
        for _ in range(seats if any(amounts) else 0):
            best = max(range(12), key=lambda k: (amounts[k] / (2 * quota[k] + 1), -k))
            quota[best] += 1
        assert [x["quota"] for x in sorted(dealt)] == quota
