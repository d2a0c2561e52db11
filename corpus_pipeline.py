"""Documents to training tokens in five stages.

Each stage is a function of (spark, docs, folder of the tables) and works on
all that the stage before kept.  Stages run as separate jobs: the result of
each is written as Parquet and read again, so a failed run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm import bpe, copies, lines, mixing, quality
from dwell.llm.staging import read_table, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rules and look like good ones."""
    return quality.judge(docs, quality.fit_verdict(docs, read_table(spark, root, "labels"))).where("kept").select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many sources carry; those that held nothing else go."""
    cleaned = lines.remove_boilerplate(docs).where((F.col("n_removed") == 0) | (F.btrim("kept_text", F.lit(lines.BLANKS)) != ""))
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cleaned.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return copies.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in place of each text, and the bytes that they decode to."""
    return bpe.encode_and_decode(docs, bpe.read_ranks())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("boilerplate_lines", drop_boilerplate),
    ("near_copies", drop_copies),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name)
    return docs
