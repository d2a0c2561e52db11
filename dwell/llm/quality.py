"""Quality rules and an isolation forest over their statistics.

Every text gets the statistics that quality rules look at: symbols, repeated
lines, repeated passages, word lengths, capitals.  Texts that break a base
rule are rejected.  For the others an isolation forest judges the statistics
together: it cuts the space of statistics at random, and a text that a few
cuts set apart from all others is unusual.  How unusual a text may be is
calibrated on labelled texts, such that nearly all good ones stay.

Defined cases: null and empty texts have no words and break a base rule;
labels with a null id or label are left out, repeated labels count once;
without labels of both kinds only the base rules decide; an empty table
gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.arrays import mix, runs, text_slices, windows, words
from dwell.llm.staging import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WIDTH = 5
#: The forest and its threshold are fitted on at most so many labelled texts.
LABELLED_ROWS = 20_000
TREES = 100
#: Texts that each tree isolates, and the cuts after which it stops.
TREE_ROWS = 256
TREE_DEPTH = 8
#: Share of good labelled texts that the threshold may reject.
MAX_GOOD_REJECTED = 0.001

#: Shares that ordinary prose keeps to: characters per word; symbols, marks and repeated words per word;
#: repeated lines per line; capitals per character.
USUAL = {
    "word_chars": (3, 10),
    "symbols": (0, 0.1),
    "dup_lines": (0, 0.5),
    "repeat_words": (0, 0.2),
    "capitals": (0, 0.2),
    "marks": (0, 0.2),
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]


def _byte_counts(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked in the table ``wanted``."""
    total = np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int64)])
    return np.diff(total[offsets])


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _table("#*$%&|<>")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _table("!?=_~^{}[]\\/@+")
_LINE_BREAK = 10


def _repeats(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes stand twice or more in their row, and which of these aren't the first."""
    keys = mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    repeated = again.copy()
    repeated[order[:-1][same]] = True
    return repeated, again


def _statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """COUNTS for each text."""
    n = len(offsets) - 1
    found = words(data, offsets)
    per_row = lambda row: np.bincount(row, minlength=n)
    # Bytes that don't continue a character, less the blanks.
    opening = np.ones(256, bool)
    opening[0x80:0xC0] = False
    opening[[0x20, *range(0x09, 0x0E)]] = False
    lines = runs(data, data != _LINE_BREAK, offsets)
    first_word = np.searchsorted(found.start, lines.start)
    spoken = first_word < np.searchsorted(found.start, lines.end)
    _, again = _repeats(lines.row[spoken], lines.hash[spoken])
    at, hashes = windows(found, REPEAT_WIDTH)
    repeated = at[_repeats(found.row[at], hashes)[0]]
    steps = np.zeros(len(found.row) + 1, np.int64)
    steps[repeated] += 1
    steps[repeated + REPEAT_WIDTH] -= 1
    covered = np.cumsum(steps[:-1]) > 0
    return [
        per_row(found.row),
        _byte_counts(data, offsets, opening),
        _byte_counts(data, offsets, _SYMBOLS),
        per_row(lines.row[spoken][again]),
        per_row(found.row[covered]),
        per_row(lines.row[spoken]),
        _byte_counts(data, offsets, _CAPITALS),
        _byte_counts(data, offsets, _MARKS),
    ]


def rule_statistics(text: Column) -> Column:
    """A struct of COUNTS for whole texts."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def statistics(texts: pa.Array) -> pa.Array:
        parts = [_statistics(*part) for part in text_slices(texts)]
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)] or [[]] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)

    return statistics(text)


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at, from columns of COUNTS: how far each share is beyond its usual range.

    1 is a tenth of the range or more.  Ordinary texts, long or short, are all
    zeros, so every cut sets unusual ones apart.
    """
    n_words, chars, symbols, dup_lines, repeat_words, lines, capitals, marks = counts.astype(float)
    n_words, chars, lines = (np.maximum(x, 1) for x in (n_words, chars, lines))
    shares = {
        "word_chars": chars / n_words,
        "symbols": symbols / n_words,
        "dup_lines": dup_lines / lines,
        "repeat_words": repeat_words / n_words,
        "capitals": capitals / chars,
        "marks": marks / n_words,
    }
    beyond = [np.maximum(low - shares[k], shares[k] - high) / (high - low) for k, (low, high) in USUAL.items()]
    return np.clip(10 * np.stack(beyond, axis=1), 0, 1)


class IsolationForest(NamedTuple):
    """Trees as full binary heaps: the feature and value of each cut, and the path length at each leaf."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    usual: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """0 to 1 for each row; the fewer cuts isolate it, the higher."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(TREE_DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] >= cut[node])
            total += path[node - len(cut)]
        return 2.0 ** (-total / len(self.cut) / self.usual)


def _usual_path(n: int) -> float:
    """Mean cuts that isolate one of ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_forest(x: np.ndarray, seed: int = 0) -> IsolationForest:
    """An isolation forest over the rows of ``x``."""
    draw = np.random.default_rng(seed)
    inner = 2**TREE_DEPTH - 1
    feature = np.zeros((TREES, inner), np.int64)
    cut = np.full((TREES, inner), np.inf)
    path = np.zeros((TREES, inner + 1))
    rows_per_tree = min(TREE_ROWS, len(x))
    for tree in range(TREES):
        held = {0: draw.choice(len(x), rows_per_tree, replace=False)}
        depths = {0: 0}
        for node in range(2 * inner + 1):
            rows, depth = held.pop(node, None), depths.pop(node, None)
            if rows is None:
                continue
            if node >= inner:
                path[tree, node - inner] = depth + _usual_path(len(rows))
                continue
            low, high = x[rows].min(axis=0), x[rows].max(axis=0)
            apart = np.flatnonzero(high > low)
            right = np.zeros(len(rows), bool)
            if len(rows) > 1 and len(apart):
                feature[tree, node] = f = draw.choice(apart)
                cut[tree, node] = c = draw.uniform(low[f], high[f])
                right = x[rows, f] >= c
                depth += 1
                held[2 * node + 2], depths[2 * node + 2] = rows[right], depth
            # An uncut node hands all its rows to the left, at the same depth.
            held[2 * node + 1], depths[2 * node + 1] = rows[~right], depth
    return IsolationForest(feature, cut, path, _usual_path(rows_per_tree))


def calibrate(scores: np.ndarray, good: np.ndarray, max_good_rejected: float = MAX_GOOD_REJECTED) -> float:
    """The lowest score to reject, from labelled scores.

    Rejects as many bad texts as it can while the share of good ones it rejects
    stays within the limit; halfway to the next score below that it leaves alone.
    """
    if good.all() or not good.any():
        return np.inf
    order = np.argsort(-scores, kind="stable")
    ranked, is_good = scores[order], good[order]
    allowed = np.cumsum(is_good) <= max_good_rejected * good.sum()
    ends = np.append(ranked[1:] < ranked[:-1], True)
    useful = np.flatnonzero(allowed & ends & ~is_good)
    if not len(useful):
        return np.inf
    last = useful[-1]
    return float((ranked[last] + ranked[last + 1]) / 2) if last + 1 < len(ranked) else float(ranked[last])


def breaks_base_rule(counts: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (counts.n_words < MIN_WORDS) | (100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words)


def fit_verdict(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[IsolationForest, float] | None:
    """A forest and its threshold from the labelled texts that pass the base rules, at most ``rows`` of them."""
    known = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(known), "doc_id")
        .select("doc_id", "quality", rule_statistics(F.col("text")).alias("counts"))
        .where(~breaks_base_rule(F.col("counts")))
        .select("quality", "counts.*")
        .toPandas()
    )
    if sample.quality.nunique() < 2:
        return None
    sample = sample.sort_values(list(sample.columns))
    x = features(sample[COUNTS].to_numpy().T)
    good = sample.quality.to_numpy() == 1
    forest = grow_forest(x)
    return forest, calibrate(forest.scores(x), good)


def judge(docs: DataFrame, fitted: tuple[IsolationForest, float] | None) -> DataFrame:
    """(doc, counts, base_failed, unusual, kept) for each row as a struct ``doc``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    counted = rows.withColumn("counts", rule_statistics(F.col("doc.text")))
    failed = breaks_base_rule(F.col("counts"))
    if fitted is None:
        unusual = F.lit(0.0)
        limit = float("inf")
    else:
        forest, limit = fitted

        @F.arrow_udf("double")
        def score(counts: pa.Array) -> pa.Array:
            columns = np.stack([c.to_numpy(zero_copy_only=False) for c in counts.flatten()])
            return pa.array(forest.scores(features(columns)))

        unusual = score("counts")
    judged = counted.withColumn("unusual", unusual).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("unusual") < F.lit(limit)))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    judged = judge(docs, fit_verdict(docs, read_table(spark, root, "labels")))
    return judged.select("doc.doc_id", *[f"counts.{c}" for c in COUNTS[:5]], "base_failed", "kept", "unusual")
