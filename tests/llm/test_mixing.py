from collections import Counter, defaultdict

from dwell.llm.mixing import mix_documents, mix_sizes, source_targets
from dwell.llm.words import word_count

SCHEMA = "doc_id long, source string, size long"


def filled(sizes, weights, cap=3):
    """Targets by sharing what is cut off again and again."""
    total, targets, full = sum(sizes.values()), {}, set()
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: cap * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if targets[s] > cap * sizes[s]}
        if not over:
            return targets
        full |= over


def test_targets_share_the_excess(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 1000), ("b", 10), ("c", 100), ("d", 0), ("é", 50), (None, 400)])]
    got = {r.source: r for r in source_targets(spark.createDataFrame(rows, SCHEMA)).collect()}
    sizes = {s: n for _, s, n in rows}
    want = filled(sizes, dict(zip(sizes, [1, 2, 3, 1, 2, 3], strict=True)))
    for source, target in want.items():
        assert got[source].source_size == sizes[source]
        assert abs(got[source].target - target) < 1e-6


def test_sources_come_near_their_targets_with_one_hot_source(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", 1 + i * 37 % 200) for i in range(3000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sizes(frame, seed=5).collect()
    assert len(mixed) == len(rows)
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    for source in taken:
        assert abs(taken[source] - target[source]) <= 201
    again = mix_sizes(frame, seed=5).collect()
    assert Counter(map(tuple, mixed)) == Counter(map(tuple, again))


def test_documents_repeat_whole_with_odd_rows(spark):
    # Made-up rows: null ids, texts and sources, a repeated row, and columns named like the operator's own.
    schema = "doc_id long, text string, source string, size int, copies string, unit int"
    rows = [(1, "a b", "x", 1, "c", 2), (1, "a b", "x", 1, "c", 2), (None, "q", None, 0, None, 0), (3, None, "y", 0, "", 0)]
    rows += [(10 + i, "w " * (i + 1), "y", i, "", i) for i in range(20)]
    docs = spark.createDataFrame(rows, schema)
    mixed = mix_documents(docs)
    assert mixed.schema == docs.schema
    assert set(map(tuple, mixed.collect())) <= set(rows)
    assert mix_documents(docs.limit(0)).count() == 0


def test_word_count(spark):
    texts = [("a b c\x0bd\n",), ("",), (None,), (" \t ",)]
    frame = spark.createDataFrame(texts, "text string")
    assert [r[0] for r in frame.select(word_count(frame.text)).collect()] == [3, 0, 0, 0]
