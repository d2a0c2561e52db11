"""How long visits go on reading, and which articles draw them now."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.operators.sessions import session_end, visit_states

#: Hours after which a visit counts half as much, and after which it no longer counts.
HALVING_HOURS = 6
KEPT_HOURS = 168


def reading_lengths(sessions: DataFrame, received_until: Column) -> DataFrame:
    """(document_id, second, is_over) for each visit: how long it read, and whether that was all.

    A visit may have read on if its session could still go on when the log ends,
    or if the next session of its id has no create and thus continues it.
    """
    following = F.lead("creates").over(Window.partitionBy("visit_id").orderBy("start"))
    went_on = (session_end() > received_until) | F.coalesce(following == 0, F.lit(False))
    known = sessions.withColumn("went_on", went_on).where(F.col("first_create").isNotNull())
    states = visit_states(known.withColumn("visit_id", F.struct("visit_id", "went_on")))
    return states.select("document_id", F.greatest("engaged_seconds", F.lit(0)).alias("second"), (~F.col("visit_id.went_on")).alias("is_over"))


def reading_survival(lengths: DataFrame) -> DataFrame:
    """Share of an article's visits still reading after each second at which one ended.

    Visits that may have read on count as long as they were seen, and never as
    ended.  Visits are first counted by second, so the counts of any parts of the
    input add up, and only those counts are put in order.
    """
    counts = lengths.groupBy("document_id", "second").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("is_over").alias("ended")
    )
    later = Window.partitionBy("document_id").orderBy(F.desc("second"))
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("document_id").orderBy("second"))
    at_risk = counts.withColumn("at_risk", F.sum("visits").over(later)).where("ended > 0")
    return at_risk.select("document_id", "second", "at_risk", "ended", left.alias("share_reading"))


#: Articles scored at once, which bounds a task's memory.
SCORED_ARTICLES = 4096


def leading_documents(hourly_visits: DataFrame, top: int) -> DataFrame:
    """(hour, document_id, score): the best ``top`` articles of each hour among every few thousand.

    Hours are numbered from 1970.  An hour's scores depend on :data:`KEPT_HOURS` hours,
    so an article's visits are gathered by spans of that length, each with the span
    before it.  All scores of a span are then one product of its visits and what a
    visit counts at each age, and only the leading ones leave the task.
    """
    hour = F.floor(F.unix_seconds("window_start") / 3600)
    span = F.floor(hour / KEPT_HOURS)
    place = F.pmod(hour, F.lit(KEPT_HOURS)).cast("int")
    spans = F.array(
        F.struct(span.alias("span"), (place + KEPT_HOURS).alias("place")), F.struct((span + 1).alias("span"), place.alias("place"))
    )
    gathered = (
        hourly_visits.select("document_id", "visits", F.inline(spans))
        .groupBy("span", "document_id")
        .agg(F.collect_list("place").alias("places"), F.collect_list("visits").alias("visits"))
        # Spans lie together, and an article's place decides between equal scores.
        .sortWithinPartitions("span", "document_id")
    )
    age = KEPT_HOURS + np.arange(KEPT_HOURS)[:, None] - np.arange(2 * KEPT_HOURS)
    counted = np.where((age >= 0) & (age < KEPT_HOURS), 0.5 ** (np.clip(age, 0, KEPT_HOURS) // HALVING_HOURS), 0.0)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["span"].to_numpy()
            starts = np.flatnonzero(np.diff(spans, prepend=spans[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(spans)], strict=True):
                for first in range(start, end, SCORED_ARTICLES):
                    rows = batch.slice(first, min(SCORED_ARTICLES, end - first))
                    visits = np.zeros((len(rows), 2 * KEPT_HOURS))
                    article = np.repeat(np.arange(len(rows)), rows["places"].value_lengths().to_numpy())
                    np.add.at(visits, (article, rows["places"].flatten().to_numpy()), rows["visits"].flatten().to_numpy())
                    scores = counted @ visits.T
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
                    score = np.take_along_axis(scores, best, axis=1)
                    hours, at = np.nonzero(score)
                    columns = [spans[start] * KEPT_HOURS + hours, rows["document_id"].take(pa.array(best[hours, at])), score[hours, at]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hour", "document_id", "score"])

    return gathered.mapInArrow(lead, "hour long, document_id string, score double")


def trending_documents(hourly_visits: DataFrame, top: int = 10) -> DataFrame:
    """The articles with the highest scores at the end of each hour that had visits.

    ``hourly_visits`` holds (document_id, window_start, visits).  A visit counts
    half as much for every full :data:`HALVING_HOURS` that have passed.  Scores are
    sums of halves of whole numbers, which doubles hold exactly in any order.
    """
    hours = hourly_visits.select(F.floor(F.unix_seconds("window_start") / 3600).alias("hour")).distinct()
    scores = leading_documents(hourly_visits, top).join(hours, "hour", "left_semi")
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("score"), "document_id"))
    ranked = scores.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select(F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("as_of"), "rank", "document_id", "score")
