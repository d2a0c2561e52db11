"""Exact Jaccard join of documents on word n-grams, and the groups it forms.

1. Documents with equal sets become one.
2. A set's n-grams are dealt by hash into more parts than linked sets can
   differ in n-grams, so one part at least is the same in both.  Whole parts go
   to an inverted index; common n-grams alone bring no sets together.
3. Sets that meet in an index list are compared by parity sketches, which
   never overstate how many n-grams two sets differ in, so a pair may be
   skipped for good.  Sets near one another stay together in a neighbourhood.
4. In each neighbourhood the overlaps of one set with all others are counted
   from its index lists.  The next set is mostly the same, so its overlaps
   follow from those by the lists of the n-grams in which the two differ.
   Lists are ordered by set size and skipped where sizes alone rule a link out.
5. Links form components.

Large neighbourhoods are cut into blocks, and no task holds more than two.  A few
sets are compared with all blocks.  Sets that these join are one group already;
every other set is compared with each block.  So the work for a large group of
near copies grows with the group, and every link that could join groups is
still decided exactly.

Defined cases: null and empty texts, and texts of blanks, have the empty set
and link with nothing; a text with fewer words than an n-gram has one n-gram,
all of it; a null id has its class but never names it; repeated rows are equal
sets; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.arrays import mix, text_slices, windows, words
from dwell.llm.components import components
from dwell.llm.staging import read_table, stage

#: Sets of sizes up to the same bound are dealt into equally many parts; each bound is so many times the last.
SIZE_STEP = 1.5
#: Sets in a block of a neighbourhood.
BLOCK_SETS = 256
#: Sketches are so many times smaller than sets, and a block holds more of them.
SKETCHES_PER_SET = 8
#: Sets of a large group that are compared with all of its others.
GUESTS = 8
#: Tasks that the members of one group are dealt to when they meet what is known of the group.
SALTS = 64

Compare = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Rule(NamedTuple):
    """What links two documents: n-grams of ``width`` words, and at least ``percent`` of their union shared."""

    width: int = 5
    percent: int = 80

    def max_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many n-grams linked sets of these sizes can differ."""
        return (a + b) * (100 - self.percent) / (100 + self.percent)


def gram_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram hash) of all texts, distinct and ordered within each row."""
    found = words(data, offsets, fold=True)
    at, hashes = windows(found, width)
    counts = np.bincount(found.row, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = counts[short].astype(np.uint64)
    for k in range(width - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] + found.hash[first[short[more]] + k])
    row, gram = np.concatenate([found.row[at], short]), np.concatenate([hashes, whole])
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    return row[new], gram[new]


def _lists(row: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """Values as one Arrow list for each of ``n`` rows."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def size_bounds(rule: Rule) -> np.ndarray:
    """Rising set sizes such that linked sets are under the same bound or under neighbouring ones."""
    step = max(SIZE_STEP, 100 / rule.percent)
    return np.unique(np.floor(step ** np.arange(int(40 / np.log2(step)))).astype(np.int64))


def part_hashes(row: np.ndarray, gram: np.ndarray, n: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the parts of each set; any two different sets that link have one in common.

    Sets that differ in d n-grams differ in at most d parts.  A set with more than d parts that aren't
    empty therefore shares one of those; one with fewer is dealt again with another seed as well.
    The lowest d + 1 parts are enough: at most d of them come before the lowest one that both sets have.
    """
    bounds = size_bounds(rule)
    own = np.searchsorted(bounds, n)
    largest = n * 100 // rule.percent
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for above in (0, 1):
        bound = bounds[own + above]
        differ = rule.max_apart(bound, bound).astype(np.int64)
        parts = differ + differ // 8 + 2
        most = rule.max_apart(n, np.minimum(bound, largest)).astype(np.int64)
        left = (n > 0) & (differ > 0) & ((largest > bounds[own]) | (above == 0))
        seed = 0
        while left.any():
            first = np.cumsum(parts * left) - parts * left
            mine = left[row]
            dealt = mix(gram[mine] + np.uint64(seed + 3))
            slot = first[row[mine]] + (dealt % parts[row[mine]].astype(np.uint64)).astype(np.int64)
            sums = np.zeros(int((parts * left).sum()), np.uint64)
            np.add.at(sums, slot, mix(dealt))
            filled = np.flatnonzero(np.bincount(slot, minlength=len(sums)))
            owner = np.repeat(np.arange(len(n)), parts * left)[filled]
            place = (filled - first[owner]) + ((own[owner] + above) << 40) + (seed << 48)
            part = mix(sums[filled] + mix(place.astype(np.uint64)))
            order = np.lexsort((part, owner))
            owner, part = owner[order], part[order]
            held = np.bincount(owner, minlength=len(n))
            kept = np.arange(len(owner)) - (np.cumsum(held) - held)[owner] <= most[owner]
            rows.append(owner[kept])
            hashes.append(part[kept])
            left &= held <= most
            seed += 1
    row, part = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(row, kind="stable")
    return row[order], part[order]


def set_signature(text: Column, rule: Rule) -> Column:
    """A struct for the n-gram set of a text: its size n, print, parts and sketch."""

    @F.arrow_udf("n long, print string, parts array<long>, sketch binary")
    def signature(texts: pa.Array) -> pa.Array:
        found = []
        for data, offsets in text_slices(texts):
            rows = len(offsets) - 1
            row, gram = gram_sets(data, offsets, rule.width)
            n = np.bincount(row, minlength=rows)
            first = np.cumsum(n) - n
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(gram + np.uint64(k)))]) for k in (1, 2)]
            prints = [f"{a:x}-{b:x}" for a, b in zip(*(s[first + n] - s[first] for s in sums), strict=True)]
            bits = 1 << np.ceil(np.log2(np.maximum(2 * n, 64))).astype(np.int64)
            start = np.cumsum(bits) - bits
            place = start[row] + (gram & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
            packed = np.packbits((np.bincount(place, minlength=int(bits.sum())) & 1).astype(np.uint8)).tobytes()
            sketches = [packed[s // 8 : (s + b) // 8] for s, b in zip(start, bits, strict=True)]
            columns = [pa.array(n), pa.array(prints), _lists(*part_hashes(row, gram, n, rule), rows), pa.array(sketches, pa.binary())]
            found.append(pa.StructArray.from_arrays(columns, ["n", "print", "parts", "sketch"]))
        kind = pa.struct([("n", pa.int64()), ("print", pa.string()), ("parts", pa.list_(pa.int64())), ("sketch", pa.binary())])
        return pa.concat_arrays([part.cast(kind) for part in found]) if found else pa.array([], kind)

    return signature(text)


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same key, from batches that are ordered by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        if held and held[-1][key][0].as_py() != keys[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            held.append(batch.slice(start, stop - start))
            if stop < len(keys):
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _pairs(a: np.ndarray, b: np.ndarray, names: list[str]) -> pa.RecordBatch:
    both = np.unique(np.stack([a, b]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=names)


def index_meetings(sets: DataFrame) -> DataFrame:
    """(hub, id): every set that shares an index list with others, and the smallest id of that list."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, hub = None, None
        for batch in batches:
            parts, ids = batch["part"].to_numpy(), batch["id"].to_numpy()
            if not len(ids):
                continue
            new = np.ones(len(ids), bool)
            new[1:] = parts[1:] != parts[:-1]
            start = np.flatnonzero(new)
            hubs = ids[start]
            if parts[0] == part:
                hubs[0] = hub
            hubs = np.repeat(hubs, np.diff(start, append=len(ids)))
            part, hub = parts[-1], hubs[-1]
            yield _pairs(hubs[hubs != ids], ids[hubs != ids], ["hub", "id"])

    postings = sets.select(F.explode("parts").alias("part"), "id").repartition("part").sortWithinPartitions("part", "id")
    met = stage(postings.mapInArrow(meet, "hub long, id long").distinct(), "index-meetings")
    return met.union(met.select("hub", F.col("hub").alias("id")).distinct())


def with_group(members: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Members (hub, id) with the columns of their group; those of one group are dealt to many tasks."""
    dealt = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return members.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(dealt, ["hub", "salt"], how).drop("salt")


def join_groups(members: DataFrame, sets: DataFrame, compare: Compare, size: int) -> DataFrame:
    """(id, component): what comparing all pairs within each group (hub, id) would join.

    ``compare`` gets sets (id, n, ...) by cell, ordered by n, and gives pairs (a, b).  A cell has one block
    of a large group, of about this size, and the same few sets of the group.  These join most blocks of
    near copies, so only sets outside the largest part of a group are compared with all others.
    """

    def compared(cells: DataFrame) -> DataFrame:
        rows = cells.join(sets, "id").repartition("cell").sortWithinPartitions("cell", "n", "id")
        return rows.mapInArrow(compare, "a long, b long")

    counted = members.groupBy("hub").agg(F.ceil(F.count("*") / size).alias("blocks"))
    large = stage(counted.where("blocks > 1"), "large-groups")
    if large.isEmpty():
        return components(compared(members.select(F.col("hub").alias("cell"), "id")))

    placed = with_group(members, large, "left")
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.coalesce("blocks", F.lit(1)))
    guests = F.array_distinct(F.array(*[F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(GUESTS)]))
    visits = (
        placed.where("blocks > 1")
        .groupBy("hub", "blocks")
        .agg(guests.alias("guests"))
        .select("hub", "blocks", F.explode("guests").alias("id"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("to"))
        .where(F.col("to") != block)
    )
    joined = components(compared(placed.select(F.xxhash64("hub", block).alias("cell"), "id").union(visits.select(F.xxhash64("hub", "to"), "id"))))

    parts = stage(
        placed.where("blocks > 1").join(joined, "id", "left").select("hub", "id", "blocks", F.coalesce("component", "id").alias("part")),
        "parts-of-large-groups",
    )
    largest = parts.groupBy("hub", "part").count().groupBy("hub").agg(
        F.max_by("part", F.struct("count", "part")).alias("largest"), F.ceil((F.sum("count") - F.max("count")) / size).alias("others")
    )
    open_groups = stage(largest.where("others > 0"), "open-groups")
    if open_groups.isEmpty():
        return joined
    left = with_group(parts, open_groups, "inner")
    everywhere = left.select("hub", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("row"), block.alias("column"))
    outside = (
        left.where("part <> largest")
        .withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where(F.col("column") != block)
        .select("hub", "id", F.pmod(F.xxhash64("id", F.lit("row")), "others").alias("row"), "column")
    )
    more = compared(everywhere.union(outside).select(F.xxhash64("hub", "row", "column").alias("cell"), "id"))
    return components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def near_sets(sizes: np.ndarray, sketches: list[bytes], rule: Rule) -> Iterator[np.ndarray]:
    """Neighbourhoods that hold both ends of each possible link; sets are ordered by size.

    Each round takes the smallest set left as a centre.  Sets that may link with it, by
    their sketches and their sizes, are done: whatever links with one of them is at most
    two links from the centre, and in this neighbourhood.  The others wait for a centre of
    their own.
    """
    widths = np.array([len(s) for s in sketches])
    packed = {w: np.frombuffer(b"".join(s for s in sketches if len(s) == w), np.uint64).reshape(-1, w // 8) for w in np.unique(widths)}
    within = np.zeros(len(sizes), np.int64)
    for w in packed:
        within[widths == w] = np.arange((widths == w).sum())
    left = np.arange(len(sizes))
    least = rule.percent / 100
    while len(left) > 1:
        size, width = sizes[left[0]], widths[left[0]]
        reach = left[: np.searchsorted(sizes[left], size / least**2 + 1, "right")]
        centre = packed[width][within[left[0]]]
        apart = np.zeros(len(reach), np.int64)
        for w in np.unique(widths[reach]):
            mine = widths[reach] == w
            # A wider sketch folds to the centre's width and keeps its meaning.
            folded = np.bitwise_xor.reduce(packed[w][within[reach[mine]]].reshape(mine.sum(), w // width, -1), axis=1)
            apart[mine] = np.bitwise_count(folded ^ centre).sum(axis=1)
        one = rule.max_apart(size, sizes[reach])
        two = rule.max_apart(size, size / least) + rule.max_apart(size / least, sizes[reach])
        near = reach[apart <= two]
        if len(near) > 1:
            yield near
        # A sketch alone can take a set for near whose own links are larger than this neighbourhood reaches.
        done = reach[(apart <= one) & (sizes[reach] <= size / least)]
        left = left[~np.isin(left, done, assume_unique=True)]


def listed(lists: np.ndarray, n: int, which: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The sets from ``start`` to ``stop`` in the index lists of these n-grams; the rest of each list is skipped.

    An entry of ``lists`` is n-gram * n + set, and all are in order.
    """
    first, end = np.searchsorted(lists, which * n + start), np.searchsorted(lists, which * n + stop)
    lengths = end - first
    at = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
    return lists[at] % n


def linked(sets: list[np.ndarray], rule: Rule) -> Iterator[tuple[int, int]]:
    """All links (earlier, later) that join parts not joined yet, among sets ordered by size.

    The overlaps of a set with all others are derived from those of the set before.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    entry = np.unique(np.concatenate(sets), return_inverse=True)[1]
    lists = np.sort(entry * n + np.repeat(np.arange(n), sizes))
    members = np.split(entry, np.cumsum(sizes)[:-1])
    part = np.arange(n)
    overlap = np.zeros(n, np.int64)
    before, last = np.zeros(0, np.int64), 0

    def count(which: np.ndarray, start: int, stop: int) -> np.ndarray:
        """How many of these n-grams each set from ``start`` to ``stop`` has."""
        return np.bincount(listed(lists, n, which, start, stop) - start, minlength=stop - start)

    for i, mine in enumerate(members):
        gone, new = np.setdiff1d(before, mine, assume_unique=True), np.setdiff1d(mine, before, assume_unique=True)
        known = i + 1
        if len(gone) + len(new) < len(mine) and last > known:
            overlap[known:last] += count(new, known, last) - count(gone, known, last)
            known = last
        # Sizes rule out all sets from here on.
        last = int(np.searchsorted(sizes, sizes[i] * 100 / rule.percent, "right"))
        if last > known:
            overlap[known:last] = count(mine, known, last)
        before = mine
        shared = overlap[i + 1 : last]
        links = i + 1 + np.flatnonzero(100 * shared >= rule.percent * (sizes[i] + sizes[i + 1 : last] - shared))
        for j in links:
            if part[i] != part[j]:
                part[part == part[j]] = part[i]
                yield i, int(j)


def linked_sets(docs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """(id, component) of all linked sets (id, n, print, parts, sketch); texts are read from ``docs`` by id."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _groups(batches, "cell"):
            ids, sizes = cell["id"].to_numpy(), cell["n"].to_numpy()
            # Neighbourhoods that overlap become one, so each set is told once for each cell.
            joined = np.arange(len(ids))
            for group in near_sets(sizes, cell["sketch"].to_pylist(), rule):
                parts = np.unique(joined[group])
                joined[np.isin(joined, parts)] = parts[0]
            shared = np.bincount(joined)[joined] > 1
            yield _pairs(ids[joined[shared]], ids[shared], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _groups(batches, "cell"):
            ids = cell["id"].to_numpy()
            grams = [g.values.to_numpy() for g in cell["grams"]]
            found = np.array(list(linked(grams, rule)), np.int64).reshape(-1, 2)
            yield _pairs(ids[found[:, 0]], ids[found[:, 1]], ["a", "b"])

    @F.arrow_udf("array<long>")
    def all_grams(texts: pa.Array) -> pa.Array:
        parts = [_lists(*gram_sets(*part, rule.width), len(part[1]) - 1) for part in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    # Neighbourhoods of different cells that overlap become one too: each set is compared in one place.
    joined = join_groups(index_meetings(sets), sets.select("id", "n", "sketch"), neighbours, SKETCHES_PER_SET * BLOCK_SETS)
    full = stage(
        docs.select(F.col("doc_id").alias("id"), "text")
        .join(joined.select("id"), "id")
        .join(sets.select("id", "n", "print"), "id")
        .withColumn("grams", all_grams("text"))
        .where(F.size("grams") == F.col("n"))
        .dropDuplicates(["id"])
        .select("id", "n", "grams"),
        "near-grams",
    )
    return join_groups(joined.select(F.col("component").alias("hub"), "id"), full, links, BLOCK_SETS)


def copy_groups(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """(doc_id, n_grams, component) for each row: the size of its set and the smallest id it reaches by links."""
    texts = docs.select("doc_id", "text")
    signed = stage(
        texts.select("doc_id", set_signature(F.col("text"), rule).alias("s")).select("doc_id", "s.*"),
        "set-signatures",
    )
    # One document stands for all with its set; the parts and sketches of sets stay where they are.
    first = stage(
        signed.where("n > 0 and doc_id is not null").groupBy("print", "n").agg(F.min("doc_id").alias("doc_id")), "distinct-sets"
    )
    sets = signed.join(first, ["doc_id", "n", "print"]).withColumnRenamed("doc_id", "id")
    parts = linked_sets(texts, sets, rule)
    named = first.withColumnRenamed("doc_id", "id").join(parts, "id", "left").select("n", "print", F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", "n", "print").join(named, ["n", "print"], "left").select(
        "doc_id", F.col("n").alias("n_grams"), F.coalesce("component", "doc_id").alias("component")
    )


def first_of_each_group(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Documents without those that reach a smaller id by links; rows of one id stay or go together."""
    groups = copy_groups(docs, rule)
    # Written first, a short list of ids is known to be short, and goes to the texts instead of them to it.
    others = stage(groups.where("component <> doc_id").select("doc_id").distinct(), "later-copies")
    return docs.join(others, "doc_id", "left_anti")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    groups = copy_groups(read_table(spark, root, "documents"), Rule(width=3, percent=90))
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))
