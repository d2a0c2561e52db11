"""Which articles share their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.columns import utc_date
from dwell.sources.scratch import new_work_dir

#: Articles of one reader that are paired within one group of rows.
LIST_LENGTH = 64
#: Fractions are compared as whole numbers of this many parts; all fractions of numbers below 10**9 stay apart.
FRACTION_PARTS = "1000000000000000000BD"


def articles_read(states: DataFrame) -> DataFrame:
    """(user_id, document_id): who has read what, once each."""
    return states.select(F.lower("user_id").alias("user_id"), "document_id").distinct()


def shared_readers(reads: DataFrame, list_length: int = LIST_LENGTH) -> DataFrame:
    """(document_id, other_document_id, shared_readers) for all pairs with a common reader, the smaller id first.

    Every pair on a reader's list counts one.  A long list is dealt into blocks,
    and every two blocks are paired in a group of their own, so that the many
    pairs of an avid reader are spread over tasks and no group holds more than
    about two blocks.  Ids may be of any type that has an order; short ones keep
    the pairs small.
    """
    blocks = reads.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / list_length).alias("blocks"))
    dealt = reads.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("document_id"), F.col("blocks")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    groups = met.groupBy("user_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("document_id", "block")).alias("articles")
    )
    first = groups.select("low", "high", "articles", F.explode("articles").alias("one"))
    # Pairs within one block are counted where the block meets itself.
    meets = F.filter(
        "articles",
        lambda a: (a.document_id > F.col("one.document_id")) & ((F.col("low") == F.col("high")) | (a.block != F.col("one.block"))),
    )
    pairs = first.select(F.col("one.document_id").alias("document_id"), F.explode(meets).alias("two"))
    return pairs.groupBy("document_id", F.col("two.document_id").alias("other_document_id")).agg(
        F.count(F.lit(1)).alias("shared_readers")
    )


def numbered_articles(reads: DataFrame) -> DataFrame:
    """(document_id, number, readers): articles numbered in the order of their ids.

    Numbers hold only for one evaluation, so store the result before using it twice.
    """
    readers = reads.groupBy("document_id").agg(F.count(F.lit(1)).alias("readers"))
    return readers.orderBy("document_id").select("document_id", F.monotonically_increasing_id().alias("number"), "readers")


def related_documents(reads: DataFrame, top: int = 10) -> DataFrame:
    """For each article, the ``top`` articles with the greatest share of common readers.

    similarity is the number of readers of both, divided by that of readers of
    either.  Articles rank by that fraction, exactly, then by common readers, then by id.
    There are far more pairs than reads, so pairs carry short numbers instead of ids,
    and only the best get their ids back.  The table of numbers is written once.
    """
    path = new_work_dir(reads.sparkSession, "articles")
    numbered_articles(reads).write.parquet(path)
    articles = reads.sparkSession.read.parquet(path)
    known = F.struct("number", "readers").alias("document_id")
    pairs = (
        shared_readers(reads.join(articles, "document_id").select("user_id", known))
        .withColumn("either", F.col("document_id.readers") + F.col("other_document_id.readers") - F.col("shared_readers"))
        .withColumn("parts", F.expr(f"cast(shared_readers as decimal(19,0)) * {FRACTION_PARTS} div either"))
    )
    one, other = F.col("document_id.number"), F.col("other_document_id.number")
    ways = F.array(F.struct(one.alias("number"), other.alias("related")), F.struct(other.alias("number"), one.alias("related")))
    both = pairs.select("shared_readers", "either", "parts", F.inline(ways))
    order = Window.partitionBy("number").orderBy(F.desc("parts"), F.desc("shared_readers"), "related")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    related = articles.select(F.col("number").alias("related"), F.col("document_id").alias("related_document_id"))
    return (
        best.join(articles.select("number", "document_id"), "number")
        .join(related, "related")
        .select("document_id", "rank", "related_document_id", "shared_readers", (F.col("shared_readers") / F.col("either")).alias("similarity"))
    )


#: Entries of a reader summary as a power of two; estimates err by about 0.8%, and small counts are exact.
SKETCH_ENTRIES = 14
#: Part of a day's visits that makes an article busy on that day, in hundredths.
BUSY_PERCENT = 1


def reader_summaries(states: DataFrame) -> DataFrame:
    """(document_id, day, visits, readers): a small mergeable summary of each article-day's readers."""
    return states.groupBy("document_id", utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.theta_sketch_agg(F.lower("user_id"), SKETCH_ENTRIES).alias("readers")
    )


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated common readers of any two busy article-days, from their summaries alone.

    At most a hundred articles are busy on one day.  Pairs are joined by the later
    day, so each article-day meets only the busy articles of one day at a time.
    """
    of_day = summaries.groupBy("day").agg(F.sum("visits").alias("all"))
    busy = summaries.join(of_day, "day").where(F.col("visits") * 100 >= F.col("all") * BUSY_PERCENT).select("document_id", "day", "readers")
    days = busy.agg(F.max("day")).first()[0]
    later = busy.withColumn("other_day", F.explode(F.sequence("day", F.coalesce(F.lit(days), F.col("day")))))
    others = busy.select(F.col("document_id").alias("other_document_id"), F.col("day").alias("other_day"), F.col("readers").alias("other"))
    pairs = later.join(others, "other_day").where((F.col("other_day") > F.col("day")) | (F.col("other_document_id") > F.col("document_id")))
    return pairs.select(
        "document_id",
        "day",
        "other_document_id",
        "other_day",
        F.theta_sketch_estimate("readers").alias("readers"),
        F.theta_sketch_estimate("other").alias("other_readers"),
        F.theta_sketch_estimate(F.theta_intersection("readers", "other")).alias("shared_readers"),
    )
