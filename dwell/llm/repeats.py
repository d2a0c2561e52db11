"""Removal of long byte strings that occur earlier in the corpus.

A byte goes if a string of 100 bytes around it also starts earlier: in a
document with a smaller id, or further up in its own.

1. Each 100-byte window is known by the smallest hash among the 40-byte
   strings in it.  Equal windows have equal smallest hashes, and only pieces
   of text whose smallest hash occurs more than once go further.
2. Pieces are dealt out by that hash, in shards.  A window is a text of four
   symbols, the hashes of its 25-byte strings, and each shard is kept as the
   Burrows-Wheeler transform of these texts.
3. Shards with windows of the same hash are merged by their transforms alone.
   The interleaving of suffixes of one symbol less and the symbols before them
   give the next one, so four passes of merging sorted lists interleave whole
   windows, and none is sorted again.
4. The transform also tells which neighbours have a common prefix of all four
   symbols.  They are one repeated interval, of which the earliest window stays.

A merged shard keeps one window of each interval, so thousands of copies take
no more room than one.  A hash that very many texts share, such as that of a
licence line among ever different text, is dealt out to several tasks.  What
each of them keeps is compared by the hash of the whole window, which only equal
windows share, so no task holds more of it than its part.

Defined cases: a null text is empty; a null id comes after all others; rows
that repeat an id are the same place, not earlier ones; texts under 100 bytes
stay whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwell.llm.arrays import mix, text_slices
from dwell.llm.staging import read_table, stage

WINDOW = 100
GRAM = 40
SYMBOL = 25
#: Windows in a shard.
SHARD_WINDOWS = 250_000
#: Occurrences of one smallest hash that go to one task.
HASH_SHARE = 20_000
#: Hashes are computed for so many bytes at a time, which fit a core's cache.
HASH_BYTES = 100_000
#: Where a span is; the last two are the hash of a window that is yet to be compared.
SPAN_COLUMNS = ["doc", "from", "to", "high", "low"]
#: The place of a null id: after all others.
LAST_ID = (1 << 63) - 1

_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash step, and their inverses."""
    steps = np.uint64(_STEP), np.uint64(pow(_STEP, -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.full(n, step)) for step in steps)


def string_hashes(data: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, the hash of the string of so many bytes at every place that has one."""
    powers, back = _powers(1 << len(data).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=total[1:])
    return [mix((total[w:] - total[:-w]) * back[: len(data) - w + 1]) if len(data) >= w else total[:0] for w in widths]


class Pieces(NamedTuple):
    """Runs of windows with the same smallest hash, and how often that is certain to occur in each: once or twice."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    times: np.ndarray


def window_pieces(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """All windows of some texts as pieces."""
    if len(data) < WINDOW:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, np.zeros(0, np.uint64), none)
    grams = least = string_hashes(data, GRAM)[0]
    wanted, width = WINDOW - GRAM + 1, 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    # No window starts in the last 99 bytes of a text.
    tails = np.zeros(len(data) + 1, np.int8)
    np.add.at(tails, np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1]), 1)
    np.add.at(tails, offsets[1:], -1)
    whole = np.cumsum(tails[: len(least)], dtype=np.int8) == 0
    changes = least[1:] != least[:-1]
    opens, closes = whole.copy(), whole.copy()
    opens[1:] &= changes | ~whole[:-1]
    closes[:-1] &= changes | ~whole[1:]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    # A run that goes on behind the place of its smallest hash has that hash again.
    again = np.flatnonzero((grams[: len(least) - 1] == least[1:]) & whole[1:] & ~opens[1:]) + 1
    times = np.ones(len(first), np.int64)
    times[np.searchsorted(first, again, "right") - 1] = 2
    return Pieces(np.searchsorted(offsets, first, "right") - 1, first, last, least[first], times)


class Windows(NamedTuple):
    """Windows in order of their places: symbols, one row for each depth, where they are, and if their hash is dealt out."""

    symbols: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    shared: np.ndarray

    def take(self, which: slice) -> Windows:
        return Windows(self.symbols[:, which], self.doc[which], self.start[which], self.shared[which])


class Shard(NamedTuple):
    """Windows in suffix order, as the Burrows-Wheeler transform of their symbols.

    Row h of ``before`` has the symbol before each suffix of h symbols, in the
    order of these.  Row h of ``rest`` has, for each suffix of one symbol more,
    in their order, the place among those of h symbols of what follows its first.
    """

    before: np.ndarray
    rest: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    shared: np.ndarray


def transformed(windows: Windows) -> tuple[Shard, np.ndarray]:
    """The transform of some windows, and their suffix order."""
    order, before, rest = np.arange(len(windows.doc)), [], []
    for symbols in windows.symbols[::-1]:
        before.append(symbols[order])
        rest.append(np.argsort(before[-1], kind="stable").astype(np.int32))
        order = order[rest[-1]]
    return Shard(np.stack(before), np.stack(rest), windows.doc[order], windows.start[order], windows.shared[order]), order


def interleaved(one: Shard, other: Shard) -> Shard:
    """The transform of the windows of two shards, from the transforms of each.

    Suffixes are in the order of their first symbol, then of the rest.  Where the
    rests of both shards stand is known from the pass before, and each shard has
    its own suffixes in order, so a pass only has to merge two sorted lists.
    """
    shards, n = (one, other), len(one.doc) + len(other.doc)
    places = [np.arange(len(one.doc)), np.arange(len(one.doc), n)]
    before, rest = np.empty((len(one.before), n), np.uint64), np.empty((len(one.rest), n), np.int32)
    for h in range(len(before)):
        firsts = [s.before[h][s.rest[h]] for s in shards]
        rests = [at[s.rest[h]] for s, at in zip(shards, places, strict=True)]
        # How many suffixes start with a smaller symbol ranks the symbols of both shards alike.
        ranks = [np.searchsorted(firsts[0], first) + np.searchsorted(firsts[1], first) for first in firsts]
        keys = [rank * n + at for rank, at in zip(ranks, rests, strict=True)]
        for s, at in zip(shards, places, strict=True):
            before[h, at] = s.before[h]
        places = [np.arange(len(key)) + np.searchsorted(against, key) for key, against in zip(keys, keys[::-1], strict=True)]
        for at, after in zip(places, rests, strict=True):
            rest[h, at] = after
    both = [np.empty(n, column.dtype) for column in one[2:]]
    for s, at in zip(shards, places, strict=True):
        for column, values in zip(both, s[2:], strict=True):
            column[at] = values
    return Shard(before, rest, *both)


def interval_starts(shard: Shard) -> np.ndarray:
    """Whether each window differs from the one before it, by the common prefixes of ever longer suffixes."""
    new, interval = np.ones(len(shard.doc), bool), np.zeros(len(shard.doc), np.int32)
    for before, rest in zip(shard.before, shard.rest, strict=True):
        first, interval = before[rest], interval[rest]
        new[1:] = (first[1:] != first[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new, dtype=np.int32)
    return new


def thinned(shard: Shard, keep: np.ndarray) -> Shard:
    """The transform of the marked windows only."""
    before, rest, kept = [], [], keep
    for symbols, after in zip(shard.before[::-1], shard.rest[::-1], strict=True):
        after = after[kept]
        kept = np.zeros(len(keep), bool)
        kept[after] = True
        before.append(symbols[kept])
        rest.append((np.cumsum(kept, dtype=np.int32) - 1)[after])
    return Shard(np.stack(before[::-1]), np.stack(rest[::-1]), shard.doc[keep], shard.start[keep], shard.shared[keep])


def without_repeats(shard: Shard) -> tuple[Shard, np.ndarray]:
    """The earliest window of each repeated interval, and which windows are later ones."""
    new = interval_starts(shard)
    first = np.flatnonzero(new)
    length = np.diff(first, append=len(new))
    doc = np.minimum.reduceat(shard.doc, first)
    in_first = np.where(shard.doc == np.repeat(doc, length), shard.start, LAST_ID)
    start = np.minimum.reduceat(in_first, first)
    later = np.flatnonzero(in_first != np.repeat(start, length))
    return thinned(shard, new)._replace(doc=doc, start=start), later


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, Windows]]:
    """(first hash, last hash, windows of the last hash from, windows) for consecutive pieces."""
    for batch in batches:
        lengths = np.diff(np.frombuffer(batch["piece"].buffers()[1], np.int32)[batch["piece"].offset :][: len(batch) + 1])
        windows = lengths - WINDOW + 1
        ends = np.cumsum(windows)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SHARD_WINDOWS, "right")))
            part, n = batch.slice(start, stop - start), windows[start:stop]
            data = np.frombuffer(b"".join(part["piece"].to_pylist()), np.uint8)
            symbols = string_hashes(data, SYMBOL)[0]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = nth + np.repeat(np.cumsum(lengths[start:stop]) - lengths[start:stop], n)
            keys = part["key"].to_numpy()
            found = Windows(
                np.stack([symbols[at + d] for d in range(0, WINDOW, SYMBOL)]),
                np.repeat(part["doc"].to_numpy(), n),
                np.repeat(part["start"].to_numpy(), n) + nth,
                np.repeat(part["shared"].to_numpy(zero_copy_only=False), n),
            )
            yield keys[0], keys[-1], int(n[: np.searchsorted(keys, keys[-1])].sum()), found
            start = stop


def _spans(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """(doc, from, to) of the bytes under runs of consecutive windows."""
    opens = np.ones(len(doc), bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(doc)) - 1 if len(first) else first
    columns = [pa.array(c) for c in (doc[first], start[first], start[last] + WINDOW)]
    return pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(first), pa.int64())] * 2], names=SPAN_COLUMNS)


def _undecided(shard: Shard) -> pa.RecordBatch:
    """Windows that may start earlier in another task's part of their smallest hash, with 128 bits of hash for each."""
    at = np.flatnonzero(shard.shared)
    doc, start, hashes = shard.doc[at], shard.start[at], np.full((2, len(at)), [[1], [2]], np.uint64)
    # A window is read out of the transform from its first symbol on.
    for before, rest in zip(shard.before[::-1], shard.rest[::-1], strict=True):
        at = rest[at]
        hashes = mix(hashes * np.uint64(_STEP) + before[at])
    columns = [doc, start, start + WINDOW, *hashes.view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=SPAN_COLUMNS)


def repeated_spans(pieces: DataFrame) -> DataFrame:
    """(doc, from, to): bytes of pieces (key, doc, start, piece, shared) under windows that start earlier too."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, held = None, None
        for first, last, last_from, found in _shards(batches):
            # Windows of the last hash may go on in the next shard and are held until it is through.
            for part, key in [(found.take(np.s_[:last_from]), first), (found.take(np.s_[last_from:]), last)]:
                if not len(part.doc):
                    continue
                shard, order = transformed(part)
                kept, later = without_repeats(shard)
                later = np.sort(order[later])
                yield _spans(part.doc[later], part.start[later])
                if key == open_key:
                    both = interleaved(held, kept)
                    kept, later = without_repeats(both)
                    later = later[np.lexsort((both.start[later], both.doc[later]))]
                    yield _spans(both.doc[later], both.start[later])
                elif held is not None:
                    yield _undecided(held)
                open_key, held = key, kept
        if held is not None:
            yield _undecided(held)

    ordered = pieces.repartition("key").sortWithinPartitions("key", "doc", "start")
    found = stage(ordered.mapInArrow(merge, ", ".join(f"{c} long" for c in SPAN_COLUMNS)), "repeated-spans")
    place = F.struct("doc", "from")
    undecided = found.where("high is not null").withColumn("first", F.min(place).over(Window.partitionBy("high", "low")))
    return found.where("high is null").union(undecided.where(place != F.col("first")).drop("first")).select("doc", "from", "to")


def _packed(text: Column) -> Column:
    """A text as compressed bytes, for its way through a shuffle."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor()
        return pa.array([packer.compress((t or "").encode()) for t in texts.to_pylist()], pa.binary())

    return pack(text)


def _unpacked(packed: pa.Array) -> Iterator[bytes]:
    reader = zstandard.ZstdDecompressor()
    return (reader.decompress(p) for p in packed.to_pylist())


def _shares(dealt: pa.Array, row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The share that each (row, key) is dealt to, by one list of (key, share) for each row; 0 if it isn't dealt out."""
    owner = np.repeat(np.arange(len(dealt)), dealt.value_lengths().to_numpy())
    entries = dealt.flatten()
    if not len(entries):
        return np.zeros(len(row), np.int64)
    known = mix(entries.field("key").to_numpy().view(np.uint64) + mix(owner.astype(np.uint64)))
    order = np.argsort(known)
    wanted = mix(key + mix(row.astype(np.uint64)))
    place = order[np.minimum(np.searchsorted(known[order], wanted), len(order) - 1)]
    return np.where(known[place] == wanted, entries.field("share").to_numpy()[place], 0)


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """(key, doc, start, piece, shared): the pieces of text (doc, text) whose smallest hash occurs more than once.

    The key is that hash, or where it is shared out, the hash and the share.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in text_slices(batch["text"], HASH_BYTES):
                found = window_pieces(data, offsets)
                key, doc = np.repeat(found.key, found.times), np.repeat(batch["doc"].to_numpy()[at + found.row], found.times)
                at += len(offsets) - 1
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc)], names=["key", "doc"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of the last hash wait until it is through or is certain to be shared out.
        waiting, told = np.zeros((2, 0), np.int64), 0
        for batch in chain(batches, [None]):
            rows = waiting if batch is None else np.append(waiting, [batch["key"].to_numpy(), batch["doc"].to_numpy()], axis=1)
            if not rows.shape[1]:
                continue
            keys = rows[0]
            first = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
            length = np.diff(first, append=len(keys))
            before = np.zeros(len(first), np.int64)
            before[0] = told if told and keys[0] == last else 0
            count = before + length
            ready = len(keys) if batch is None or count[-1] > HASH_SHARE else first[-1]
            told, last = (count[-1] if ready == len(keys) else 0), keys[-1]
            nth = np.arange(len(keys)) - np.repeat(first - before, length)
            share = np.where(np.repeat(count > HASH_SHARE, length), nth // HASH_SHARE + 1, 0)
            repeated = np.flatnonzero(np.repeat(count > 1, length)[:ready])
            waiting = rows[:, ready:]
            yield pa.RecordBatch.from_arrays([pa.array(c[repeated]) for c in (*rows, share)], names=["key", "doc", "share"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in text_slices(pa.array(_unpacked(batch["packed"]), pa.large_string()), HASH_BYTES):
                row, first, last, key, _ = window_pieces(data, offsets)
                # A hash that is repeated is wanted from every document that has it.
                wanted = batch["keys"].slice(at, len(offsets) - 1).flatten().to_numpy()
                live = np.flatnonzero(np.isin(key.view(np.int64), wanted))
                text, row, first, last, key = data.tobytes(), row[live], first[live], last[live] + WINDOW, key[live]
                share = _shares(batch["dealt"].slice(at, len(offsets) - 1), row, key)
                key = np.where(share > 0, mix(key + share.astype(np.uint64)), key)
                pieces = [text[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                columns = [key.view(np.int64), batch["doc"].to_numpy()[at + row], first - offsets[row]]
                at += len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(pieces, pa.binary()), pa.array(share > 0)],
                    names=["key", "doc", "start", "piece", "shared"],
                )

    found = docs.select("doc", "text").mapInArrow(keys, "key long, doc long").repartition("key").sortWithinPartitions("key")
    dealt = F.when(F.col("share") > 0, F.struct("key", "share"))
    wanted = (
        found.mapInArrow(again, "key long, doc long, share long")
        .groupBy("doc")
        .agg(F.collect_set("key").alias("keys"), F.collect_set(dealt).alias("dealt"))
    )
    texts = docs.select("doc", _packed(F.col("text")).alias("packed"))
    return texts.join(wanted, "doc").mapInArrow(cut, "key long, doc long, start long, piece binary, shared boolean")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's bytes without those that a longer repeat covers."""

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cleaned(packed: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(_unpacked(packed), spans.to_pylist(), strict=True):
            kept, at, n_spans = [], 0, 0
            for span in sorted(gone or [], key=lambda s: (s["from"], s["to"])):
                if span["from"] > at or not n_spans:
                    n_spans += 1
                    kept.append(text[at : span["from"]])
                at = max(at, span["to"])
            kept.append(text[at:])
            left = b"".join(kept)
            rows.append((len(text), len(text) - len(left), n_spans, left))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), "text")
    spans = repeated_spans(repeated_pieces(texts))
    gone = spans.groupBy("doc").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    packed = texts.select("doc_id", "doc", _packed(F.col("text")).alias("packed"))
    return packed.join(gone, "doc", "left").select("doc_id", cleaned("packed", "spans").alias("c")).select("doc_id", "c.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document when repeats of 100 bytes or more are removed."""
    removed = remove_repeats(read_table(spark, root, "documents"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
