"""Exact nearest vectors against brute force."""

from __future__ import annotations

import numpy as np

from fleetcast.llm import topk


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    monkeypatch.setattr(topk, "ROW_BLOCK", 150)
    r = np.random.default_rng(6)
    vectors = r.normal(0, 0.3, (400, 8))
    vectors[100:200] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    usable = topk.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert usable.count() == 400
    found = topk.top_k(usable, usable.where("vec_id % 20 = 0"), 5).toPandas()
    whole, ids = np.floor(vectors * 256), np.arange(400)
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        own = found[found["query_id"] == q].sort_values("rank")
        assert own["vec_id"].tolist() == best and own["score"].tolist() == scores[best].astype(int).tolist()
    assert len(topk.top_k(usable.limit(0), usable.limit(0)).collect()) == 0
