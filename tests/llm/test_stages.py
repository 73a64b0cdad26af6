"""The stages of the corpus pipeline on made-up documents with odd values and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _score string, score long, taken string, class_id long, row string"
WORDS = ["river", "stone", "light", "under", "green", "paper", "small", "north", "cloud", "metal", "grass", "sound"]


def _prose(seed, words=150):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, junk that its labels call bad, a near copy, a leaked benchmark item and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    leak = _prose(1000, 40)
    texts = {i: _prose(i) for i in range(60)} | {i: "#$ 00 %% " * random.Random(i).randint(20, 90) + str(i) for i in range(60, 120)}
    texts |= {200: texts[3] + " end", 201: f"{_prose(7000)} {leak} {_prose(7001)}", 202: None, 203: ""}
    rows = [(i, t, "en", "ab"[i % 2], None if t is None else len(t), "kept", 7, "kept", 8, "kept") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, (None, _prose(8000), None, None, None, "kept", 7, "kept", 8, "kept")], SCHEMA)
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def _ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_each_filter_drops_just_its_own(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    everything = _ids(docs)
    good = stages["quality"](spark, docs, corpus)
    assert {*range(60), 200, 201, None} <= _ids(good) and not _ids(good) & set(range(60, 120))
    for name, lost in (("near_duplicates", 200), ("decontamination", 201)):
        kept = stages[name](spark, docs.where("doc_id is null or doc_id not between 60 and 119"), corpus)
        assert everything - _ids(kept) - set(range(60, 120)) - {203} == {lost}, name  # one empty text may stand for both
        assert kept.schema == docs.schema
    mixed = stages["mixing"](spark, docs, corpus)
    for df in (good, mixed):
        assert df.columns == docs.columns
        assert df.select("_score", "score", "taken", "class_id", "row").distinct().collect() == [("kept", 7, "kept", 8, "kept")]


def test_the_whole_pipeline_writes_tokens_of_what_is_left(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    assert found.count() > 0 and not _ids(found) & {200, 201, *range(60, 120)}


def test_no_documents(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus).count() == 0, name
