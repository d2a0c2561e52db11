import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.llm import topk


def brute_force(vectors, k, every):
    usable = {}
    for vec_id, x in vectors:
        if vec_id is not None and x is not None and all(v is not None and np.isfinite(v) for v in x):
            usable[vec_id] = np.floor(np.array(x, np.float32).astype(float) * 64)
    rows = []
    for q in (v for v in usable if v % every == 0):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(usable[q], x, strict=True)), v) for v, x in usable.items() if v != q)[:k]
        rows += [(q, rank, v, -score) for rank, (score, v) in enumerate(scores, 1)]
    return sorted(rows)


def test_equals_brute_force_with_many_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    draw = np.random.default_rng(3)
    vectors = [(i, draw.normal(size=8).tolist() if i % 3 else [0.5] * 8) for i in range(400)]
    vectors += [(500, None), (501, [None] * 8), (520, [float("nan")] * 8), (540, [float("inf")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(5)
    whole = topk.whole_vectors(frame)
    got = topk.top_k(whole, whole.where("vec_id % 20 = 0"), 6).collect()
    assert sorted(map(tuple, got)) == brute_force(vectors, 6, 20)


def test_fewer_candidates_than_asked_for_and_none(spark):
    frame = topk.whole_vectors(spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-3.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in topk.top_k(frame, frame.where("vec_id = 0"), 9).orderBy("rank").collect()] == [
        (0, 1, 1, 8192),
        (0, 2, 2, -12288),
    ]
    assert topk.top_k(frame.limit(0), frame.limit(0), 3).count() == 0


def test_equals_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW embeddings AS FROM '{root}/embeddings.parquet'")
        want = db.execute(topk.NEAREST_VECTORS).fetchall()
    got = topk.nearest_vectors(spark, root)
    assert sorted(map(tuple, got.select(*map(F.col, ("query_id", "rank", "vec_id", "score"))).collect())) == sorted(want)


def test_large_components_are_exact(spark):
    draw = np.random.default_rng(9)
    vectors = [(i, [float(draw.choice([1e3, 1e6]) * x) for x in draw.normal(size=3)]) for i in range(60)] + [(60, [1.0, 1e-3, 1e9])]
    frame = topk.whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    got = topk.top_k(frame, frame.where("vec_id % 20 = 0"), 7).collect()
    assert sorted(map(tuple, got)) == brute_force(vectors, 7, 20)
    with pytest.raises(Exception, match="too large for a long"):
        topk.top_k(*[topk.whole_vectors(spark.createDataFrame([(0, [1e12]), (1, [1e12])], "vec_id long, embedding array<float>"))] * 2, 1).collect()
