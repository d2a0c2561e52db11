import random
from collections import Counter

import pytest

from dwell.llm import spelling


def apart(a, b):
    """Whether two words differ by exactly one added, dropped or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-n, v) for v, n in counts.items() if apart(w, v)) for w in counts}
    forms = {w: found[0][1] for w, found in near.items() if found and -found[0][0] >= 5 * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, form, root, n, len(near[word]), counts.get(form)))
    return sorted(rows, key=str)


def grouped(spark, occurrences):
    frame = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int").repartition(4)
    return sorted(map(tuple, spelling.spelling_variants(frame).collect()), key=str)


@pytest.mark.parametrize("filter_words", [spelling.FILTER_WORDS, 20])
def test_equals_brute_force(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    draw = random.Random(3)
    base = ["".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(80)]
    occurrences = [w for w in base for _ in range(int(5 ** draw.uniform(0.8, 4)))]
    # A chain of forms, equally common ones, a word of 3,000 letters and words that are too short or rare.
    for word, n in {"letters": 700, "lettters": 130, "letttters": 25, "lettttters": 5, "formal": 50, "former": 50, "formel": 5}.items():
        occurrences += [word] * n
    occurrences += ["ÿ" * 3000] * 5 + ["ÿ" * 2999] * 25 + ["short"] * 90 + ["rarely"] * 4
    want = brute_force(occurrences)
    assert ("lettttters", "letttters", "letters", 5, 1, 25) in want and ("formel", "formal", "formal", 5, 2, 50) in want
    assert grouped(spark, occurrences) == want


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-Élan ab1c × ÷"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words(docs).collect()] == [(1, w) for w in ("ab", "Élan", "ab", "c", "×", "÷")]


def test_no_words(spark):
    assert grouped(spark, []) == []
