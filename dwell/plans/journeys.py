"""Where readers go from each article, and where that leads in the long run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor
from dwell.plans.queries import log_pipeline
from dwell.sources.scratch import new_work_dir

#: How often a reader follows one of an article's moves instead of turning to any article.
FOLLOWED = 0.85
#: Largest relative error of a long-run share.
TOLERANCE = 0.001


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def moves(states: DataFrame) -> DataFrame:
    """(from_id, to_id, n): how often a reader's next visit led from one article to another.

    Visits are put in order within each reader's hours; the first and last visit
    of an hour link it to the next, so no reader's visits need to meet in one task.
    """
    visit = F.struct("created_at", "visit_id", "document_id")
    visits = states.select(F.lower("user_id").alias("user_id"), hour_floor(F.col("created_at")).alias("hour"), visit.alias("visit"))
    following = F.lead("visit.document_id").over(Window.partitionBy("user_id", "hour").orderBy("visit"))
    within = visits.select(F.col("visit.document_id").alias("from_id"), following.alias("to_id"))
    hours = visits.groupBy("user_id", "hour").agg(F.min("visit").alias("first"), F.max("visit").alias("last"))
    next_hour = F.lead("first.document_id").over(Window.partitionBy("user_id").orderBy("hour"))
    between = hours.select(F.col("last.document_id").alias("from_id"), next_hour.alias("to_id"))
    return within.union(between).where(F.col("from_id") != F.col("to_id")).groupBy("from_id", "to_id").agg(F.count(F.lit(1)).alias("n"))


def long_run_shares(articles: DataFrame, steps: DataFrame, followed: float = FOLLOWED, tolerance: float = TOLERANCE) -> DataFrame:
    """(document_id, share): the share of steps that endless reading spends on each article.

    A step follows one of the article's moves with probability ``followed``, and
    leads to any article otherwise or where there are none.  The shares are passed
    on along the moves until they settle.  What a step changes shrinks by ``followed``
    at least, so all further steps change less than followed / (1 - followed) of it in
    total; that is kept below ``tolerance`` of the smallest share possible.
    """
    count = articles.count()
    if not count:
        return articles.withColumn("share", F.lit(0.0))
    leaving = steps.groupBy("from_id").agg(F.sum("n").alias("all"))
    # Every step moves the chances and shares again, so they carry short numbers instead of ids.
    numbers = _stored(articles.select("document_id", F.monotonically_increasing_id().alias("article")), "numbers")
    chances = _stored(
        steps.join(leaving, "from_id")
        .join(numbers.select(F.col("document_id").alias("from_id"), F.col("article").alias("from")), "from_id")
        .join(numbers.select(F.col("document_id").alias("to_id"), F.col("article").alias("to")), "to_id")
        .select("from", "to", (F.col("n") / F.col("all")).alias("chance")),
        "chances",
    )
    anywhere = (1 - followed) / count
    shares = numbers.select("article", F.lit(1.0 / count).alias("share"), F.lit(1.0).alias("change"))
    while True:
        passed = shares.join(chances, F.col("article") == F.col("from")).groupBy("to").agg(
            F.sum(F.col("share") * F.col("chance")).alias("passed")
        )
        reached = shares.join(passed, F.col("article") == F.col("to"), "left")
        step = _stored(reached.select("article", F.coalesce("passed", F.lit(0.0)).alias("passed"), F.col("share").alias("before"), "change"), "shares")
        total, change = step.agg(F.sum("passed"), F.sum("change")).first()
        # What no move passed on is spread over all articles.
        share = F.lit(followed) * (F.col("passed") + F.lit((1 - total) / count)) + F.lit(anywhere)
        shares = step.select("article", share.alias("share"), F.abs(share - F.col("before")).alias("change"))
        if change * followed / (1 - followed) <= tolerance * anywhere:
            return shares.join(numbers, "article").select("document_id", "share")


def next_documents(states: DataFrame) -> DataFrame:
    """For each article: moves away from it, where most of them lead, and its long-run share."""
    articles = _stored(states.select("document_id").distinct(), "articles")
    steps = _stored(moves(states), "moves")
    most = F.min(F.struct((-F.col("n")).alias("negated"), F.col("to_id"))).alias("most")
    leaving = steps.groupBy(F.col("from_id").alias("document_id")).agg(F.sum("n").alias("moves"), most)
    return (
        long_run_shares(articles, steps)
        .join(leaving, "document_id", "left")
        .select(
            "document_id",
            F.coalesce("moves", F.lit(0)).cast("long").alias("moves"),
            F.col("most.to_id").alias("next_document_id"),
            F.coalesce(-F.col("most.negated"), F.lit(0)).cast("long").alias("next_moves"),
            F.col("share").alias("long_run_share"),
        )
    )


def next_documents_of_log(spark: SparkSession, root: str) -> DataFrame:
    """Moves between the articles of the log; visits are rebuilt once."""
    visits = log_pipeline(spark, root).states.select("visit_id", "created_at", "user_id", "document_id")
    return next_documents(_stored(visits, "visits"))
