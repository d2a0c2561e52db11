"""Hard negatives: rows of another label that score almost as high as a positive.

Every anchor is scored against all rows.  The few best rows of its own label
are its positives, and each opens a window of scores just below its own.  The
pairs go through one secondary sort: they are dealt out by anchor and sorted
by anchor, falling score and id, so that a single reader meets each positive
before the negatives of its window, and keeps nothing but the open windows.

Anchors go to the tasks in blocks.  A first pass finds the positives.  With
their scores known, a second pass sends only pairs that can be among the first
of a window, so that a label with a third of all rows costs no more than another.

Defined cases: rows without an id or label, and vectors that are null or hold
null or non-finite components, take no part; a shorter vector has zeros at its
end; repeated rows of one id are one anchor (with the smallest label and
vector) and never answer it, and each counts for other anchors; ties go to the
smaller id; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.staging import stage
from dwell.llm.vectors import inner_products, is_usable, matrix, whole_parts

#: Anchors that one set of passes scores; bounds what is sent to each task and what it keeps.
ANCHOR_BLOCK = 4096
#: Vectors that a task scores at once.
SCORED_ROWS = 512
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative's score is at least this many hundredths of the positive's.
LEAST_PERCENT = 80

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
SCORED = "anchor_id long, score long, vec_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Anchors(NamedTuple):
    """A block of anchors as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray


def labelled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, parts) of the rows that take part, from (vec_id, label, embedding)."""
    there = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding"))
    return vectors.where(there).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        whole_parts(F.col("embedding"), scale).alias("parts"),
    )


def _first(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best scores of each key, by key and falling score; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, keys))
    ranks = np.arange(len(order)) - np.searchsorted(keys[order], keys[order])
    return order[ranks < most]


def _best_in_windows(
    batches: Iterator[pa.RecordBatch], anchors: Anchors, same_label: bool, low: np.ndarray, high: np.ndarray, most: int
) -> Iterator[pa.RecordBatch]:
    """The first ``most`` rows of these batches in each window of scores from ``low`` to ``high``.

    Windows are given as one row per anchor.  A window that is full already takes
    only scores that can still enter it.
    """
    wide = low.shape[1]
    low = low.copy()
    held = [np.zeros(0, np.int64)] * 4
    seen = 0
    for batch in batches:
        for start in range(0, len(batch), SCORED_ROWS):
            part = batch.slice(start, SCORED_ROWS)
            ids = part["vec_id"].to_numpy()
            fits = (anchors.labels[:, None] == part["label"].to_numpy()) == same_label
            fits &= anchors.ids[:, None] != ids
            scores = inner_products(anchors.parts, matrix(part["parts"], anchors.parts.shape[1]), fits)
            for nth in range(wide):
                anchor, at = np.nonzero(fits & (scores >= low[:, nth, None]) & (scores <= high[:, nth, None]))
                if not len(anchor):
                    continue
                new = anchor * wide + nth, scores[anchor, at], ids[at], at + seen
                held = [np.concatenate(pair) for pair in zip(held, new, strict=True)]
            kept = _first(*held[:3], most)
            held = [column[kept] for column in held]
            full = np.flatnonzero(held[0][most - 1 :] == held[0][: max(0, len(held[0]) - most + 1)])
            low.reshape(-1)[held[0][full]] = held[1][full + most - 1]
            seen += len(part)
    # A row in several windows of an anchor is sent once.
    _, once = np.unique(np.stack([held[0] // wide, held[3]]), axis=1, return_index=True)
    columns = anchors.ids[held[0][once] // wide], held[1][once], held[2][once]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "score", "vec_id"])


def _scored(vectors: DataFrame, anchors: Anchors, same_label: bool, low: np.ndarray, high: np.ndarray, most: int) -> DataFrame:
    return vectors.mapInArrow(lambda batches: _best_in_windows(batches, anchors, same_label, low, high, most), SCORED)


def _least_score(score: int, percent: int) -> int:
    """The smallest whole score that is at least ``percent`` hundredths of ``score``."""
    return -(-percent * score // 100)


def _block_pairs(vectors: DataFrame, anchors: Anchors, positives: int, negatives: int, percent: int) -> DataFrame:
    """Positives of a block of anchors, and all negatives that may be among the first of a window."""
    everywhere = np.full((len(anchors.ids), 1), LOWEST), np.full((len(anchors.ids), 1), HIGHEST)
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = _scored(vectors, anchors, True, *everywhere, positives).withColumn("rank", rank).where(F.col("rank") <= positives)
    found = stage(best, "positives")
    table = found.toArrow()
    # Windows that no positive opens hold no score.
    low = np.full((len(anchors.ids), positives), HIGHEST)
    high = np.full((len(anchors.ids), positives), LOWEST)
    order = np.argsort(anchors.ids)
    rows = order[np.searchsorted(anchors.ids, table["anchor_id"].to_numpy(), sorter=order)]
    scores, nth = table["score"].to_numpy(), table["rank"].to_numpy() - 1
    high[rows, nth] = scores
    low[rows, nth] = [_least_score(int(score), percent) for score in scores]
    others = _scored(vectors, anchors, False, low, high, negatives)
    return found.select("anchor_id", "score", F.lit(False).alias("is_negative"), "vec_id").union(
        others.select("anchor_id", "score", F.lit(True), "vec_id")
    )


def _emit(batches: Iterator[pa.RecordBatch], most: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Read pairs in order of (anchor, falling score, positives first, id) and emit the negatives of each window."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for anchor_id, score, is_negative, vec_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not is_negative:
                windows.append([vec_id, score, _least_score(score, percent), 0])
                continue
            for window in windows:
                positive_id, positive_score, least, found = window
                if found < most and least <= score <= positive_score:
                    window[3] += 1
                    out.append((anchor_id, positive_id, found + 1, vec_id, positive_score, score))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*out, strict=True) if out else [()] * len(kinds)
        names = [field.split()[0] for field in MINED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """For each anchor and positive, the first negatives whose score is just below the positive's.

    Both tables hold (vec_id, label, parts) as :func:`labelled_vectors` gives them;
    ``vectors`` is read several times and should be stored.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    width = vectors.agg(F.max(F.size("parts"))).first()[0] or 0
    asked = stage(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("row")).select("vec_id", "row.*"), "anchors")
    blocks = -(-asked.count() // ANCHOR_BLOCK)
    pairs = [vectors.sparkSession.createDataFrame([], "anchor_id long, score long, is_negative boolean, vec_id long")]
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if len(table):
            parts = matrix(table["parts"].combine_chunks(), width)
            mine = Anchors(table["vec_id"].to_numpy(), table["label"].to_numpy(), parts)
            pairs.append(_block_pairs(vectors, mine, positives, negatives, least_percent))
    dealt = reduce(DataFrame.union, pairs).repartition("anchor_id")
    in_order = dealt.sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "vec_id")
    return in_order.mapInArrow(lambda batches: _emit(batches, negatives, least_percent), MINED)
