import random
import re

import numpy as np
import pytest

from dwell.llm import copies
from dwell.llm.copies import Rule, copy_groups, first_of_each_group, linked, near_sets

SCHEMA = "doc_id long, text string, n string, component int"


def gram_set(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def brute_force(rows, rule):
    """Every pair compared; component by union of links."""
    sets = {doc_id: gram_set(text, rule.width) for doc_id, text, *_ in rows}
    part = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {doc_id: (len(sets[doc_id]), part[doc_id]) for doc_id in sets}


def corpus(seed):
    """Made-up texts: near copies of a few originals with more and more edits, sharing some passages."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=3))
    shared = " ".join(word() for _ in range(12))
    texts = [None, "", " \n", "One", "one", "one two", "One  TWO", "É x y", "é x y"]
    for _ in range(6):
        original = [word() for _ in range(draw.choice([5, 30, 120]))]
        for edits in range(40):
            copy = list(original)
            for _ in range(draw.randint(0, edits // 4)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + (" " + shared if draw.random() < 0.3 else ""))
    draw.shuffle(texts)
    return [(i, text, "", 0) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("rule", "block"), [(Rule(), 256), (Rule(3, 90), 16)])
def test_groups_equal_brute_force(spark, monkeypatch, rule, block):
    monkeypatch.setattr(copies, "BLOCK_SETS", block)
    rows = corpus(rule.width)
    got = {r.doc_id: (r.n_grams, r.component) for r in copy_groups(spark.createDataFrame(rows, SCHEMA), rule).collect()}
    assert got == brute_force(rows, rule)


@pytest.mark.parametrize("rule", [Rule(), Rule(3, 90), Rule(1, 60)])
def test_sets_that_link_share_a_part(rule):
    draw = np.random.default_rng(4)
    sets, links = [], []
    for n in [*range(1, 40), 150, 700] * 5:
        one = draw.choice(1 << 60, n, replace=False).astype(np.uint64)
        cut = draw.integers(0, n * (100 - rule.percent) // 100 + 1)
        added = (100 * (n - cut) - rule.percent * n) // rule.percent
        other = np.concatenate([one[cut:], draw.choice(1 << 60, added, replace=False).astype(np.uint64)])
        assert 100 * (n - cut) >= rule.percent * (n + added)
        if cut or added:
            links.append(len(sets))
        sets += [one, other]
    n = np.array([len(s) for s in sets])
    row, part = copies.part_hashes(np.repeat(np.arange(len(sets)), n), np.concatenate(sets), n, rule)
    parts = [set(part[row == i].tolist()) for i in range(len(sets))]
    assert len(links) > 50 and all(parts[i] & parts[i + 1] for i in links)
    assert not parts[0] & parts[-1]


def test_neighbourhoods_hold_both_ends_of_every_link():
    rule, draw = Rule(3, 90), np.random.default_rng(1)
    base = draw.choice(1 << 40, 300, replace=False).astype(np.uint64)
    sets = []
    for i in range(120):
        keep = base[draw.random(300) > i / 600]
        sets.append(np.unique(np.concatenate([keep, draw.integers(1 << 40, 1 << 41, i // 8).astype(np.uint64)])))
    sets.sort(key=len)
    sizes = np.array([len(s) for s in sets])
    sketches = []
    for s in sets:
        bits = 1 << int(np.ceil(np.log2(max(2 * len(s), 64))))
        sketches.append(np.packbits((np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes())
    near = [set(g.tolist()) for g in near_sets(sizes, sketches, rule)]
    for i in range(len(sets)):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 90 * (sizes[i] + sizes[j] - shared):
                assert any({i, j} <= g for g in near)


def test_short_texts_that_grow_by_a_few_words(spark):
    # Made-up texts: each grows twice, and the middle one has the smallest id.
    draw, rows = random.Random(3), []
    for i in range(150):
        grown = [str(draw.random()) for _ in range(60)]
        size, more = (30, 8) if i < 60 else (draw.randint(20, 40), draw.randint(3, 9))
        rows += [(3 * i + k, " ".join(grown[: size + n * more]), "", 0) for k, n in enumerate((1, 0, 2))]
    got = {r.doc_id: (r.n_grams, r.component) for r in copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows, Rule())


def test_work_for_a_group_of_near_copies_grows_with_the_group(spark):
    size, compared = 20, {}
    for n in (400, 1600):
        seen = spark.sparkContext.accumulator(0)

        def close(batches, seen=seen):
            """Ids are near when under 3/4 of the group apart; the last 5 are near nothing but each other."""
            for cell in copies._groups(batches, "cell"):
                ids = cell["id"].to_numpy()
                seen.add(len(ids))
                a, b = np.triu_indices(len(ids), 1)
                a, b = ids[a], ids[b]
                near = np.where((a >= n - 5) | (b >= n - 5), (a >= n - 5) & (b >= n - 5), abs(a - b) < n * 3 // 4)
                yield copies._pairs(a[near], b[near], ["a", "b"])

        members = spark.range(n).selectExpr("1L as hub", "id")
        sets = spark.range(n).selectExpr("id", "1L as n")
        got = {r.id: r.component for r in copies.join_groups(members, sets, close, size).collect()}
        assert got == {i: 0 if i < n - 5 else n - 5 for i in range(n)}
        compared[n] = seen.value
    assert 400 < compared[400] and compared[1600] < 5 * compared[400]


def test_links_join_what_is_linked():
    sets = [np.arange(n, n + 20) for n in (0, 1, 2, 50, 51, 90)]
    assert sorted(linked(sets, Rule(3, 90))) == [(0, 1), (1, 2), (3, 4)]


def test_index_lists_are_read_only_where_sizes_allow_a_link(monkeypatch):
    rule, draw, read = Rule(3, 90), np.random.default_rng(5), []
    base = draw.choice(1 << 40, 400, replace=False)
    sets = [np.unique(np.concatenate([base[: 10 + 3 * i], draw.integers(1 << 40, 1 << 41, i % 4)])) for i in range(120)]
    sets.sort(key=len)
    sizes = np.array([len(s) for s in sets])
    whole = copies.listed

    def listed(lists, n, which, start, stop):
        found = whole(lists, n, which, start, stop)
        read.extend((start, stop, s) for s in found)
        return found

    monkeypatch.setattr(copies, "listed", listed)
    part = np.arange(len(sets))
    for a, b in linked(sets, rule):
        part[part == part[b]] = part[a]
    want = np.arange(len(sets))
    for j in range(len(sets)):
        for i in range(j):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 90 * (sizes[i] + sizes[j] - shared):
                want[want == want[j]] = want[i]
    assert (part[:, None] == part).tolist() == (want[:, None] == want).tolist()
    assert read and all(start <= s < stop and 90 * sizes[s] <= 100 * sizes[start] for start, stop, s in read)


def test_one_of_each_group_stays_and_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(5, text, "", 0), (2, text.upper(), "", 0), (None, text, "", 0), (9, None, "", 0), (8, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, None, 9, 8}
    assert copy_groups(docs.limit(0)).count() == 0
