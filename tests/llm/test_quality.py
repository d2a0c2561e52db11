import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

import pyarrow as pa

from dwell.llm.arrays import text_slices
from dwell.llm.quality import COUNTS, _statistics, calibrate, fit_verdict, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The first five statistics of a text, counted one by one."""
    found = WORD.findall(text)
    passages = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    repeated = {j for i in range(len(found) - 4) if passages[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab é𝄞\n\t#|")) | st.none(), max_size=6))
def test_statistics(texts):
    parts = [_statistics(*part) for part in text_slices(pa.array(texts, pa.string()))]
    got = [np.concatenate(c).tolist() for c in zip(*parts, strict=True)][:5] if texts else [[]] * 5
    assert list(zip(*got, strict=True)) == [tuple(counted(t or "")) for t in texts]


def texts(draw, n, bad):
    """Made-up prose, and the same with symbols after each word."""
    syllables = ["an", "the", "or", "ti", "on", "er", "st", "ha"]
    for _ in range(n):
        found = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(draw.randint(20, 200))]
        yield " ".join(w + "%%%" if bad else w for w in found)


def test_verdict_on_held_out_texts(spark):
    draw = random.Random(5)
    rows = [(t, 1) for t in texts(draw, 900, False)] + [(t, 0) for t in texts(draw, 60, True)]
    docs = spark.createDataFrame([(i, t, "c") for i, (t, _) in enumerate(rows)], "doc_id int, text string, counts string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(rows) if i % 2] + [(None, 0), (3, None)], "doc_id int, quality int")
    judged = judge(docs, fit_verdict(docs, labels)).collect()
    kept = {r.doc.doc_id: r.kept for r in judged}
    assert all(kept[i] == bool(q) for i, (_, q) in enumerate(rows))


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b c d e f g h i j"), (1, None)], "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    judged = judge(docs, fit_verdict(docs, labels)).collect()
    assert Counter(r.kept for r in judged) == {True: 1, False: 3}
    assert [judged[0].counts[c] for c in COUNTS] == [0] * len(COUNTS)
    assert judge(docs.limit(0), None).count() == 0


def test_threshold_leaves_good_texts():
    scores, good = np.array([0.9, 0.8, 0.7, 0.6, 0.5]), np.array([False, False, True, False, True])
    assert 0.7 < calibrate(scores, good, 0) < 0.8
    assert 0.5 < calibrate(scores, good, 0.5) < 0.6
    assert calibrate(scores, good | True) == np.inf
