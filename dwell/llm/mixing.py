"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 2.3 times its size takes every document twice and
three tenths of them once more.  Which ones is settled by dependent rounding:
two documents with fractional chances exchange words until one of them is
certainly in or certainly out, and the other goes on to the next exchange.
Exchanges keep the expected words, so a source misses its target by at most
half of one document.  Documents meet in small random groups; what each group
leaves over meets again one level up, until one document per source remains.

Defined cases: null texts and texts without words have size 0 and are taken
as often as the rest of their source's whole copies; a null source is a
source; rows that repeat an id within a source are drawn together; an empty
table gives an empty mix.  The same rows and seed give the same mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwell.llm.staging import read_table, stage
from dwell.llm.words import word_count

#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Documents that one group rounds at a time.
GROUP_ROWS = 128


def source_targets(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources weigh 1, 2, 3, 1, 2, 3 ... in code point order, null last, and
    share all words by weight.  No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight.  Sources fill up in
    the order of their room per weight, which gives the final level in one
    pass over the per-source sums.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    room = F.col("source_size") * max_repeats
    weighed = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("room", room)
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    # The first source that the level doesn't fill fixes the level for all after it.
    levels = weighed.withColumn("level", level).withColumn(
        "level",
        F.first(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level")), ignorenulls=True).over(
            fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    target = F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("room")), F.col("room"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def _exchange(held: Column, other: Column, seed: int) -> Column:
    """One exchange of words between the document held so far and another.

    Moves words either way by chance, such that the expected words of both stay, and
    sets aside the one that became certain.
    """
    to_held = F.least(held.words * (1 - held.chance), other.words * other.chance)
    to_other = F.least(held.words * held.chance, other.words * (1 - other.chance))
    draw = F.pmod(F.xxhash64(F.lit(seed), held.unit, other.unit), F.lit(1 << 30)) / (1 << 30)
    gains = draw * (to_held + to_other) < to_other
    held_settles = F.when(
        gains, held.words * (1 - held.chance) <= other.words * other.chance
    ).otherwise(held.words * held.chance <= other.words * (1 - other.chance))
    moved = F.when(gains, to_held).otherwise(-to_other)
    settled = F.when(
        held_settles, F.struct(held.unit.alias("unit"), gains.cast("int").alias("extra"))
    ).otherwise(F.struct(other.unit.alias("unit"), (~gains).cast("int").alias("extra")))
    chance = F.when(held_settles, other.chance - moved / other.words).otherwise(held.chance + moved / held.words)
    return F.struct(
        F.when(held_settles, other.unit).otherwise(held.unit).alias("unit"),
        F.when(held_settles, other.words).otherwise(held.words).alias("words"),
        F.greatest(F.least(chance, F.lit(1.0)), F.lit(0.0)).alias("chance"),
        F.array_append(held.settled, settled).alias("settled"),
    )


def round_chances(units: DataFrame, seed: int = 0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """0 or 1 extra copies for units (source, unit, words, chance), as (source, unit, extra)."""
    settled = []
    level = 0
    while True:
        sizes = units.groupBy("source").agg(F.count("*").alias("n"))
        largest = sizes.agg(F.max("n")).first()[0] or 0
        group = F.pmod(F.xxhash64(F.lit(seed + level), "unit"), F.ceil(F.col("n") / group_rows))
        grouped = (
            units.join(sizes.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", group.alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct("words", "unit", "chance")), asc=False).alias("members"))
        )
        first = F.col("members")[0]
        none = F.array().cast("array<struct<unit:bigint,extra:int>>")
        start = F.struct(first.unit.alias("unit"), first.words.alias("words"), first.chance.alias("chance"), none.alias("settled"))
        rest = F.slice("members", F.lit(2), F.size("members"))
        rounded = stage(
            grouped.select("source", F.aggregate(rest, start, lambda held, x: _exchange(held, x, seed)).alias("left")),
            "rounded-groups",
        )
        settled.append(rounded.select("source", F.explode("left.settled").alias("s")).select("source", "s.unit", "s.extra"))
        units = rounded.select("source", "left.unit", "left.words", "left.chance")
        if largest <= group_rows:
            last = units.select("source", "unit", F.round("chance").cast("int").alias("extra"))
            return reduce(DataFrame.union, settled, last)
        level += 1


def copies(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (source, unit, copies) for rows (doc_id, source, size)."""
    totals = targets.withColumn(
        "repeats", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    ).select(F.col("source").alias("of"), "repeats")
    units = (
        sized.groupBy("source", unit_key())
        .agg(F.sum("size").cast("double").alias("words"))
        .join(totals, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("chance", F.col("repeats") - F.floor("repeats"))
    )
    units = stage(units, "mix-units")
    extra = round_chances(units.where("words > 0 and chance > 0").select("source", "unit", "words", "chance"), seed)
    extra = extra.select(F.col("source").alias("of"), F.col("unit").alias("drawn"), "extra")
    return units.join(
        extra, (F.col("unit") == F.col("drawn")) & F.col("source").eqNullSafe(F.col("of")), "left"
    ).select("source", "unit", (F.floor("repeats") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def unit_key() -> Column:
    """What is drawn together: the rows of one id within a source."""
    return F.xxhash64("doc_id", "source").alias("unit")


def mix_sizes(sized: DataFrame, seed: int = 0) -> DataFrame:
    """Rows (doc_id, source, size) with their source's size and target and their ``copies`` in the mix."""
    targets = stage(source_targets(sized), "source-targets")
    taken = copies(sized, targets, seed).select(F.col("source").alias("of"), F.col("unit").alias("drawn"), "copies")
    goals = targets.withColumnRenamed("source", "goal_of")
    return (
        sized.withColumn("unit", unit_key())
        .join(taken, (F.col("unit") == F.col("drawn")) & F.col("source").eqNullSafe(F.col("of")))
        .join(goals, F.col("source").eqNullSafe(F.col("goal_of")))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, written once for the passes that follow."""
    return stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-words")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns unchanged."""
    sized = sized_documents(docs)
    taken = copies(sized, stage(source_targets(sized), "source-targets"), seed).where("copies > 0")
    taken = taken.select(F.col("source").alias("of"), F.col("unit").alias("drawn"), "copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), unit_key(), "source")
    return (
        rows.join(taken, (F.col("unit") == F.col("drawn")) & F.col("source").eqNullSafe(F.col("of")))
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 1, 2, 3 in turn."""
    mixed = mix_sizes(sized_documents(read_table(spark, root, "documents")))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "source",
        "copies",
    )
