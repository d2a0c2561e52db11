"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand slots, and a small stored map
says which shard holds each slot.  Bytes are summed per slot, so shards are
balanced by editing the map: only the slots that move take their records
along.  Map versions are kept side by side, and a reader can go back to the
one a data set was written with.

Defined cases: a null text has no bytes; a null id hashes like any other
value; repeated rows fall into one slot and are numbered one after another;
an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwell.llm.staging import read_table, stage
from dwell.sources.scratch import new_work_dir

SLOTS = 4096
SHARDS = 40
#: Bytes that a stored record takes besides its text.
RECORD_OVERHEAD = 16

MAP_SCHEMA = "slot int, shard int, bytes long"


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record key."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def edit_slot_map(slot_bytes: dict[int, int], shards: int, previous: dict[int, int] | None = None) -> dict[int, int]:
    """Slot to shard, with nearly equal bytes in each shard.

    Slots keep the shard that ``previous`` gives them, as far as it still
    exists.  The others go, largest first, to the emptiest shard.  Then slots
    move from the fullest shard to the emptiest while that narrows the gap.
    """
    placed = {slot: shard for slot, shard in (previous or {}).items() if shard < shards and slot in slot_bytes}
    loads = [0] * shards
    held = defaultdict(set)
    for slot, shard in placed.items():
        loads[shard] += slot_bytes[slot]
        held[shard].add(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(slot_bytes.keys() - placed.keys(), key=lambda s: (-slot_bytes[s], s)):
        load, shard = heapq.heappop(heap)
        placed[slot] = shard
        held[shard].add(slot)
        loads[shard] = load + slot_bytes[slot]
        heapq.heappush(heap, (loads[shard], shard))
    mean = sum(loads) / shards
    while True:
        full = max(range(shards), key=lambda s: (loads[s], -s))
        empty = min(range(shards), key=lambda s: (loads[s], s))
        fitting = [slot for slot in held[full] if 0 < slot_bytes[slot] < loads[full] - loads[empty]]
        if not fitting:
            return placed
        wanted = min(loads[full] - mean, mean - loads[empty])
        moved = min(fitting, key=lambda s: (abs(slot_bytes[s] - wanted), s))
        held[full].remove(moved)
        held[empty].add(moved)
        loads[full] -= slot_bytes[moved]
        loads[empty] += slot_bytes[moved]
        placed[moved] = empty


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of a slot map: slot, shard, bytes."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def write_slot_map(records: DataFrame, path: str, version: int, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Store the next version of the map under ``path`` for records with (slot, size) and return it.

    Version 1 places every slot; a later one edits the version before it.
    The driver holds one number per slot, never records.
    """
    spark = records.sparkSession
    loads = dict.fromkeys(range(slots), 0)
    loads |= {r.slot: r.bytes for r in records.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}
    previous = {r.slot: r.shard for r in read_slot_map(spark, path, version - 1).collect()} if version > 1 else None
    placed = edit_slot_map(loads, shards, previous)
    rows = [(slot, shard, loads[slot]) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/version={version}")
    return read_slot_map(spark, path, version)


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Records with their ``shard`` and ``position``, numbered without gaps from 0 in each shard.

    Records are numbered within their slot and slots follow one another in
    their shard, so no task sorts a whole shard.
    """
    counts = records.groupBy("slot").agg(F.count("*").alias("in_slot"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(F.broadcast(counts), "slot").select(
        "slot", "shard", F.coalesce(F.sum("in_slot").over(before), F.lit(0)).alias("start")
    )
    in_slot = F.row_number().over(Window.partitionBy("slot").orderBy(*order))
    return (
        records.withColumn("nth", in_slot)
        .join(F.broadcast(starts), "slot")
        .withColumn("position", F.col("start") + F.col("nth") - 1)
        .drop("start", "nth")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt over 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    records = stage(sized.withColumn("slot", virtual_slot(F.col("doc_id"), F.col("text_crc32"))), "sized-documents")
    slot_map = write_slot_map(records, new_work_dir(spark, "slot-map"), version=1)
    return place(records, slot_map, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )
