import random
import zlib

from pyspark.sql import functions as F

from dwell.llm.shards import edit_slot_map, place, virtual_slot, write_slot_map


def test_sizes_are_nearly_equal_and_growing_moves_few_slots():
    draw = random.Random(4)
    loads = {slot: int(draw.lognormvariate(8, 1)) for slot in range(2000)}
    first = edit_slot_map(loads, 20)
    grown = edit_slot_map(loads, 21, first)
    for placed, shards in ((first, 20), (grown, 21)):
        sums = [0] * shards
        for slot, shard in placed.items():
            sums[shard] += loads[slot]
        assert max(sums) - min(sums) < 0.01 * sum(sums) / shards
    moved = sum(loads[s] for s in loads if first[s] != grown[s])
    assert moved < 1.3 * sum(loads.values()) / 21


def test_positions_are_gapless_and_map_versions_stay(spark, scratch):
    rows = [(i % 900, f"text {i % 700}" if i % 50 else None) for i in range(1000)] + [(None, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    records = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"), virtual_slot(F.col("doc_id"), slots=64).alias("slot"))
    first = write_slot_map(records, scratch, 1, shards=7, slots=64)
    placed = place(records, first, ["doc_id", "size"]).collect()
    assert len(placed) == len(rows)
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r.shard, []).append(r.position)
    for positions in by_shard.values():
        assert sorted(positions) == list(range(len(positions)))
    second = write_slot_map(records, scratch, 2, shards=8, slots=64)
    before, after = ({r.slot: r.shard for r in m.collect()} for m in (first, second))
    assert 0 < sum(before[s] != after[s] for s in before) < 24


def test_empty_table(spark, scratch):
    records = spark.createDataFrame([], "doc_id long, size long, slot int")
    assert place(records, write_slot_map(records, scratch, 1), ["doc_id"]).count() == 0


def test_checksum_is_the_usual_crc32(spark):
    row = spark.createDataFrame([("é",)], "t string").select(F.crc32(F.col("t").cast("binary"))).first()
    assert row[0] == zlib.crc32("é".encode())
