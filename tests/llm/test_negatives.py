import numpy as np
import pytest

from dwell.llm import negatives

ROW = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows, every, positives=5, most=5):
    usable = [(i, label, [int(np.floor(float(np.float32(v)) * 256)) for v in x]) for i, label, x in rows
              if None not in (i, label, x) and all(v is not None and np.isfinite(v) for v in x)]
    out = []
    for anchor, label, x in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i, other == label) for i, other, y in usable if i != anchor)
        for best, positive, _ in [s for s in scored if s[2]][:positives]:
            near = [s for s in scored if not s[2] and 80 * -best <= 100 * -s[0] <= 100 * -best][:most]
            out += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows, every, **options):
    frame = spark.createDataFrame([(*row, "x") for row in rows], ROW).repartition(5)
    vectors = negatives.labelled_vectors(frame)
    return sorted(map(tuple, negatives.hard_negatives(vectors, vectors.where(f"vec_id % {every} = 0"), **options).collect()))


def test_equals_brute_force_with_a_hot_label_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(negatives, "SCORED_ROWS", 16)
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(3)) if i % 3 else 0, (draw.normal(size=6) + 1).tolist() if i % 4 else [0.5] * 6) for i in range(300)]
    rows += [(400, None, [1.0] * 6), (401, 1, None), (420, 1, [None] * 6), (440, 1, [float("nan")] * 6), (None, 1, [1.0] * 6)]
    want = brute_force(rows, 20)
    assert len(want) > 200 and mined(spark, rows, 20) == want


def test_few_rows_and_none(spark):
    # The negative shares its score with the second positive; the third has no negative below it.
    rows = [(0, 1, [1.0]), (7, 1, [2.0]), (8, 1, [1.5]), (2, 2, [1.5]), (9, 1, [-1.0])]
    assert mined(spark, rows, 10) == [(0, 8, 1, 2, 98304, 98304)]
    assert mined(spark, [], 10) == []


def test_large_components_are_exact(spark):
    rows = [(0, 1, [1e5, 1.0]), (1, 1, [1e6, 0.5]), (2, 2, [1e6, 0.25]), (3, 2, [1e6, 0.75])]
    assert mined(spark, rows, 10) == brute_force(rows, 10) != []
    with pytest.raises(Exception, match="too large for a long"):
        mined(spark, [(0, 1, [1e20]), (1, 1, [1e20])], 10)
