import random

import numpy as np
import pytest

from dwell.llm import repeats


def brute_force(rows):
    """Every window looked up in all earlier ones."""
    seen, result = {}, {}
    texts = sorted({(repeats.LAST_ID if i is None else i, (t or "").encode()) for i, t in rows})
    for doc, text in texts:
        for start in range(len(text) - 99):
            seen.setdefault(text[start : start + 100], (doc, start))
    for doc, text in texts:
        gone = bytearray(len(text))
        for start in range(len(text) - 99):
            if seen[text[start : start + 100]] != (doc, start):
                gone[start : start + 100] = b"\1" * 100
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result[doc] = (len(text), sum(gone), spans, kept)
    return result


def corpus():
    """Made-up texts with passages of 90 to 400 characters that occur in several places."""
    draw = random.Random(2)
    letters = lambda n: "".join(draw.choices("abcdeé ", k=n))
    passages = [letters(draw.randint(90, 400)) for _ in range(12)]
    texts = ["".join(draw.choice([letters(60), draw.choice(passages)]) for _ in range(draw.randint(0, 8))) for _ in range(80)]
    texts += [None, "", "x" * 500, "x" * 99, "x" * 100, "ab" * 300, texts[5], texts[5], letters(5000)]
    return [(3 * i, t) for i, t in enumerate(texts)] + [(None, texts[5]), (15, texts[5])]


def corpus_from(first):
    """The same texts with ids from ``first`` on."""
    return [(None if i is None else first + i, t) for i, t in corpus()]


@pytest.mark.parametrize("shard", [1_000_000, 150])
def test_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_WINDOWS", shard)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in rows], "doc_id long, text string, doc int, packed string").repartition(4)
    want = brute_force(rows)
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        doc = repeats.LAST_ID if r.doc_id is None else r.doc_id
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[doc]


def test_a_line_among_different_texts_is_shared_out(spark, monkeypatch):
    # Made-up texts that share a line of 60 characters, and some of them the text around it too.
    monkeypatch.setattr(repeats, "HASH_SHARE", 10, raising=False)
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    line, around = letters(60), [(letters(70), letters(70)) for _ in range(20)]
    rows = []
    for i in range(150):
        before, after = draw.choice(around) if i % 3 else (letters(70), letters(70))
        rows.append((i, letters(30) + before + line + after))
    docs = spark.createDataFrame([*rows, *corpus_from(1000)], "doc_id long, text string").repartition(3)
    pieces = repeats.repeated_pieces(docs.selectExpr("coalesce(doc_id, 9223372036854775807) as doc", "text")).where("doc < 1000")
    assert max(r[1] for r in pieces.select("key", "doc").distinct().groupBy("key").count().collect()) <= 10
    want = brute_force([*rows, *corpus_from(1000)])
    for r in repeats.remove_repeats(docs).collect():
        doc = repeats.LAST_ID if r.doc_id is None else r.doc_id
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[doc]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merged_transforms_equal_the_transform_of_all_windows():
    draw = np.random.default_rng(4)
    for n, m in [(0, 5), (1, 1), (40, 300), (500, 500)]:
        # Made-up windows of few different symbols, so that many have common prefixes.
        symbols = draw.integers(0, 3, (4, n + m)).astype(np.uint64) << np.uint64(62)
        every = repeats.Windows(symbols, np.arange(n + m), np.zeros(n + m, np.int64), np.ones(n + m, bool))
        whole, order = repeats.transformed(every)
        assert order.tolist() == sorted(range(n + m), key=lambda i: (*symbols[:, i], i))
        one, other = (repeats.transformed(every.take(part))[0] for part in (np.s_[:n], np.s_[n:]))
        both = repeats.interleaved(one, other)
        for got, want in zip(both, whole, strict=True):
            assert np.array_equal(got, want)
        rows = [tuple(symbols[:, i]) for i in order]
        new = repeats.interval_starts(both)
        assert new.tolist() == [not i or rows[i] != rows[i - 1] for i in range(n + m)]
        distinct = np.unique(symbols, axis=1)
        again, _ = repeats.transformed(repeats.Windows(distinct, *[np.zeros(distinct.shape[1], np.int64)] * 3))
        thin = repeats.thinned(both, new)
        assert np.array_equal(thin.before[-1][thin.rest[-1]], again.before[-1][again.rest[-1]])
