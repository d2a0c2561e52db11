"""Exact top-k search by distributed histogram selection.

A block of queries goes to every task; each task scores all its vectors
against them and counts the scores in a few hundred bins per query.  The
summed counts say which bin holds a query's k-th best score, and the next
pass cuts that bin into finer ones, until it holds a single value.  A last
pass keeps the scores from there up.  No pass moves a vector or a score that
isn't needed, and a value that a third of all vectors share costs one bin.

Defined cases: vectors that are null or hold null or non-finite components,
and rows without an id, take no part; a shorter vector has zeros at its end;
rows of one id ask one query (with the smallest vector) and never answer it;
ties go to the smaller id; with fewer than k candidates all are returned;
an empty table gives an empty result.  Scores are exact whatever the size of the
components; one that no long can hold ends the search with an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwell.llm.staging import read_table, stage
from dwell.llm.vectors import inner_products, is_usable, matrix, whole_parts

#: Queries that one set of passes answers; bounds what is broadcast and what a task counts.
QUERY_BLOCK = 4096
#: A pass counts scores in 256 bins per query.
BIN_BITS = 8
#: Vectors that a task scores at once.
SCORED_ROWS = 512
#: Components are rounded down to this fraction.
SCALE = 64


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, parts): usable vectors with components floor(scale * x)."""
    usable = F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))
    return vectors.where(usable).select("vec_id", whole_parts(F.col("embedding"), scale).alias("parts"))


def _scored(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(vector ids, scores by query, which of these are answers) for some vectors at a time; no query answers itself."""
    for batch in batches:
        for start in range(0, len(batch), SCORED_ROWS):
            part = batch.slice(start, SCORED_ROWS)
            vec_ids = part["vec_id"].to_numpy()
            answers = ids[:, None] != vec_ids
            yield vec_ids, inner_products(queries, matrix(part["parts"], queries.shape[1]), answers), answers


def _above(scores: np.ndarray, low: np.ndarray) -> np.ndarray:
    """How far scores lie above the lowest ones; as unsigned numbers, no distance overflows."""
    return scores.view(np.uint64) - low.view(np.uint64)[:, None]


def _kth_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, bound: int) -> np.ndarray:
    """The k-th best score of each query, or the lowest possible if it has fewer; all scores lie within +-bound."""
    low = np.full(len(ids), -bound)
    above = np.zeros(len(ids), np.int64)
    span = 2 * bound + 1
    while True:
        # Bins are a power of two wide.
        shift = max(0, (span - 1).bit_length() - BIN_BITS)

        def count(batches: Iterator[pa.RecordBatch], span=span, shift=shift) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(ids) << BIN_BITS, np.int64)
            offsets = np.arange(len(ids))[:, None] << BIN_BITS
            for _, scores, answers in _scored(batches, ids, queries):
                beyond = _above(scores, low)
                held = answers & (scores >= low[:, None]) & (beyond < np.uint64(span))
                bins = (beyond >> np.uint64(shift)).view(np.int64) + offsets
                counts += np.bincount(bins[held], minlength=len(counts))
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found >> BIN_BITS), pa.array(found % (1 << BIN_BITS)), pa.array(counts[found])], names=["query", "bin", "n"]
            )

        counts = vectors.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        missing = F.element_at(F.lit(k - above), (F.col("query") + 1).cast("int"))
        downward = Window.partitionBy("query").orderBy(F.desc("bin"))
        reached = (
            counts.withColumn("total", F.sum("n").over(downward))
            .where(F.col("total") >= missing)
            .groupBy("query")
            .agg(F.max_by(F.struct("bin", (F.col("total") - F.col("n")).alias("before")), "bin").alias("at"))
            .select("query", "at.*")
            .toPandas()
        )
        # A query with fewer than k candidates reaches no bin and keeps its lowest score.
        rows = reached["query"].to_numpy()
        steps = reached["bin"].to_numpy().astype(np.uint64) << np.uint64(shift)
        low[rows] = (low[rows].view(np.uint64) + steps).view(np.int64)
        above[rows] += reached["before"].to_numpy()
        if not shift:
            return low
        span = 1 << shift


def _best(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """Scores of at least ``least``, from each task the k best of a query at most."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for vec_ids, scores, answers in _scored(batches, ids, queries):
            query, at = np.nonzero(answers & (scores >= least[:, None]))
            new = query, vec_ids[at], scores[query, at]
            query, vec_id, score = (np.concatenate(pair) for pair in zip(held, new, strict=True))
            order = np.lexsort((vec_id, -score, query))
            first = np.searchsorted(query[order], query[order])
            order = order[np.arange(len(order)) - first < k]
            held = [query[order], vec_id[order], score[order]]
        columns = [pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])]
        yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(keep, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: the k best inner products of each query, both given as (vec_id, parts)."""
    squares = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x * x)
    size = vectors.agg(F.max(F.sqrt(squares)).alias("norm"), F.max(F.size("parts")).alias("width")).first()
    asked = stage(queries.groupBy("vec_id").agg(F.min("parts").alias("parts")), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    answers = [vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")]
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        table = mine.toArrow().combine_chunks()
        if not len(table):
            continue
        ids = table["vec_id"].to_numpy()
        parts = matrix(table["parts"].combine_chunks(), size.width)
        # No score is larger than the product of two vectors' lengths, nor than a long.
        bound = min(int(np.ceil(size.norm * np.sqrt((parts**2).sum(axis=1).max()) * (1 + 1e-9))) + 1, 2**63 - 1)
        answers.append(_best(vectors, ids, parts, _kth_scores(vectors, ids, parts, k, bound), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = reduce(DataFrame.union, answers).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


#: DuckDB SQL for what nearest_vectors returns.
NEAREST_VECTORS = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS DOUBLE)) AS parts
  FROM embeddings
  WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, CAST(list_dot_product(q.parts, v.parts) AS BIGINT) AS score
  FROM v q JOIN v ON q.vec_id % 20 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, CAST(row_number() OVER w AS INTEGER) AS rank, vec_id, score
FROM scored
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER w <= 20
"""


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth, by exact inner product."""
    vectors = stage(whole_vectors(read_table(spark, root, "embeddings")), "whole-vectors")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
