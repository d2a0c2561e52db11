"""Removal of boilerplate lines by the number of distinct sites that carry them.

Each line hash gets a small HyperLogLog sketch of its sites, merged while
rows are aggregated, so a line that half of all documents carry costs no more
than a rare one.  Lines whose estimate is far above the threshold are sure; all
others with enough rows are counted exactly, as a sketch can tell too few sites
by any factor.  A boilerplate line stays in the document with the smallest id and
goes from all others, so no text is lost altogether.

Defined cases: lines compare without white space at their ends; blank lines
never count and stay; a null site is no site; a null text stays null; a null
id is never the first; repeated ids are one document; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.staging import read_table, stage

#: A line on this many sites or more is boilerplate.
MIN_SITES = 10
#: Relative error of the sketches: 32 registers for each line.
SKETCH_ERROR = 0.2

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, first_id) of lines on ``min_sites`` sites or more, from rows (doc_id, site, line)."""
    spread = stage(
        lines.groupBy("line")
        .agg(
            F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"),
            F.count("site").alias("rows"),
            F.min("doc_id").alias("first_id"),
        )
        .where(F.col("rows") >= min_sites),
        "line-spread",
    )
    unsure = spread.where(F.col("sites") <= min_sites * 2)
    counted = (
        lines.join(unsure.select("line"), "line", "left_semi")
        .where("site is not null")
        .groupBy("line", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line")
        .agg(F.count("*").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    sure = spread.where(F.col("sites") > min_sites * 2)
    return sure.select("line", "first_id").union(unsure.join(counted, "line").select("line", "first_id"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(doc, kept_text, n_lines, n_removed): each row as a struct and its text without boilerplate lines."""
    split = F.split("text", "\n", -1)
    lines = stage(
        docs.select("doc_id", F.col("source").alias("site"), F.explode(split).alias("l"))
        .select("doc_id", "site", line_key(F.col("l")).alias("line"))
        .where("line is not null"),
        "document-lines",
    )
    common = boilerplate_lines(lines, min_sites)
    removed = (
        lines.join(common, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_set("line").alias("gone"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = rows.join(removed, F.col("doc.doc_id").eqNullSafe(F.col("of")), "left")
    all_lines = F.split("doc.text", "\n", -1)
    kept = F.filter(all_lines, lambda l: ~F.coalesce(F.array_contains("gone", line_key(l)), F.lit(False)))
    return joined.select(
        "doc",
        F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.coalesce(F.size(all_lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size(all_lines) - F.size(kept)).cast("long").alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that ten or more sources carry."""
    cleaned = remove_boilerplate(read_table(spark, root, "documents"))
    return cleaned.select("doc.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))
