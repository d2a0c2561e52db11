"""Spelling variants: words that differ from a much commoner one by a single letter.

Comparing all words with each other is out of the question, and a join on all
their edits would shuffle hundreds of rows for each word.  Instead the words
go into Bloom filters, one or more for each length, which every task holds.  A
task generates all edits of its words and asks the filters; only edits that
they may hold are written out, and an exact join with the vocabulary removes
the few false ones.  A filter's words lie in blocks of 64 bits, so that a
question costs one look at memory.

Of two words that differ by an added letter the longer one finds the shorter,
and of two that differ by a replaced letter that with the smaller letter finds
the other; each pair is thus generated once.

A word's form is the commonest word near it, if that is common enough.  Forms
are several times as common as their words, so chains of forms are short.

What is broadcast has a fixed bound: a vocabulary that needs more filters than
that is probed in several passes.

Defined cases: null and empty texts have no words; an empty table gives an
empty result; repeated rows count each time; of words equally common the first
in code-point order is the form; very long words are handled a few at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.arrays import mix
from dwell.llm.staging import stage

#: A run of the letters that words are made of.
LETTERS = r"[A-Za-zÀ-ÿ]+"
ALPHABET = np.array([*map(ord, ascii_lowercase), *range(0xC0, 0x100)], np.uint8)

MIN_LENGTH = 6
MIN_OCCURRENCES = 5
#: How many times as common as its variants a form is.
FORM_RATIO = 5

BITS_PER_WORD = 24
#: Words of one filter; 200 kB of bits.
FILTER_WORDS = 1 << 16
#: Filters that one pass sends to every task, 50 MB at most.
FILTERS_PER_PASS = 256
#: Letters of the words that are edited at once.
EDITED_LETTERS = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters in every text, with A-Z in lower case."""
    run = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    lowered = F.translate("word", ascii_uppercase, ascii_lowercase)
    return run.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lowered).otherwise(F.col("word")))


def vocabulary(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """(word, n): long enough words and how often they occur, if that is often enough."""
    counts = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_occurrences)


def _powers(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(length, _STEP))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The words of some batches as matrices of letters, one for each length and so many letters."""
    for batch in batches:
        coded = [word.encode("latin-1") for word in batch["word"].to_pylist()]
        lengths = np.array([len(word) for word in coded], np.int64)
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            for start in range(0, len(places), max(1, EDITED_LETTERS // int(length))):
                some = places[start : start + max(1, EDITED_LETTERS // int(length))]
                yield np.frombuffer(b"".join(coded[i] for i in some), np.uint8).reshape(len(some), length)


class Filters(NamedTuple):
    """Bloom filters by word length: how many each length has, their blocks of bits, and where each begins."""

    parts: dict[int, int]
    blocks_each: dict[int, int]
    starts: dict[int, np.ndarray]
    blocks: np.ndarray

    def may_hold(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Whether words with these hash sums may be in the filters at hand."""
        if length not in self.starts:
            return np.zeros(sums.shape, bool)
        part, block, bits = places(sums, self.parts[length], self.blocks_each[length])
        start = self.starts[length][part]
        found = (self.blocks[np.maximum(start, 0) + block] & bits) == bits
        return found & (start >= 0)


def places(sums: np.ndarray, parts: int, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter, block and the bits within it for words with these hash sums."""
    hashed = mix(sums)
    part = (hashed % np.uint64(parts)).astype(np.int64) if parts > 1 else np.zeros(sums.shape, np.int64)
    block = ((hashed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(sums.shape, np.uint64)
    chosen = hashed * _STEP
    for nth in range(5):
        bits |= np.uint64(1) << (chosen >> np.uint64(34 + 6 * nth) & np.uint64(63))
    return part, block, bits


def build_filters(vocab: DataFrame, lengths: dict[int, int]) -> tuple[DataFrame, dict[int, int], dict[int, int]]:
    """(length, part, blocks) filters of a vocabulary, and for each length their number and size."""
    parts = {length: -(-n // FILTER_WORDS) for length, n in lengths.items()}
    blocks = {length: max(1, n // parts[length] * BITS_PER_WORD // 64) for length, n in lengths.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for letters in _by_length(batches):
            length = letters.shape[1]
            sums = (_CODES[letters] * _powers(length)).sum(axis=1, dtype=np.uint64)
            part, block, bits = places(sums, parts[length], blocks[length])
            columns = np.full(len(part), length), part, block, bits.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["length", "part", "block", "bits"])

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            length, part, block = (batch[name].to_numpy() for name in ("length", "part", "block"))
            bits = batch["bits"].to_numpy().view(np.uint64)
            for key in np.unique(np.stack([length, part]), axis=1).T.tolist():
                mine = (length == key[0]) & (part == key[1])
                held = filters.setdefault(tuple(key), np.zeros(blocks[key[0]], np.uint64))
                np.bitwise_or.at(held, block[mine], bits[mine])
        for (length, part), held in filters.items():
            yield pa.RecordBatch.from_pylist([{"length": length, "part": part, "blocks": held.tobytes()}])

    spread = vocab.select("word").mapInArrow(placed, "length long, part long, block long, bits long").repartition("length", "part")
    return spread.mapInArrow(filled, "length long, part long, blocks binary"), parts, blocks


def _edits(letters: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of words of one length that the filters may hold: which word, and the letters of each edit."""
    count, length = letters.shape
    powers = _powers(length)
    terms = _CODES[letters] * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length > 1:
        # Without one letter, those after it move a place to the front.
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        moved = np.zeros_like(terms)
        moved[:, 1:] = _CODES[letters[:, 1:]] * powers[:-1]
        after = moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1, dtype=np.uint64)
        # Of equal letters side by side, dropping any gives the same word.
        repeated = np.zeros(letters.shape, bool)
        repeated[:, 1:] = letters[:, 1:] == letters[:, :-1]
        word, at = np.nonzero(filters.may_hold(before + after, length - 1) & ~repeated)
        keep = np.arange(length) != at[:, None]
        yield word, letters[word][keep].reshape(len(word), length - 1)
    others = whole[:, None] - terms
    for letter in ALPHABET:
        word, at = np.nonzero(letters < letter)
        held = filters.may_hold(others[word, at] + _CODES[letter] * powers[at], length)
        word, at = word[held], at[held]
        edited = letters[word]
        edited[np.arange(len(word)), at] = letter
        yield word, edited


def _texts(letters: np.ndarray) -> list[str]:
    return [row.tobytes().decode("latin-1") for row in letters]


def near_words(vocab: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words one letter apart, in both directions.

    ``vocab`` holds (word, n) and is read several times; it should be stored.
    """
    lengths = {r.length: r.n for r in vocab.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()}
    table, parts, blocks = build_filters(vocab, lengths)
    table = stage(table, "word-filters")
    keys = sorted((length, part) for length, n in parts.items() for part in range(n))
    spark = vocab.sparkSession
    found = spark.createDataFrame([], "word string, near string")
    for first in range(0, len(keys), FILTERS_PER_PASS):
        mine = keys[first : first + FILTERS_PER_PASS]
        wanted = F.struct("length", "part").isin([F.struct(F.lit(a).cast("long"), F.lit(b).cast("long")) for a, b in mine])
        starts, held, size = {length: np.full(parts[length], -1) for length, _ in mine}, [], 0
        for row in table.where(wanted).toLocalIterator():
            starts[row.length][row.part] = size
            held.append(np.frombuffer(row.blocks, np.uint64))
            size += len(held[-1])
        shared = spark.sparkContext.broadcast(Filters(parts, blocks, starts, np.concatenate(held)))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for letters in _by_length(batches):
                for word, edited in _edits(letters, shared.value):
                    yield pa.RecordBatch.from_arrays([pa.array(_texts(letters[word]), pa.string()), pa.array(_texts(edited), pa.string())], names=["word", "near"])

        found = found.union(vocab.select("word").mapInArrow(probe, "word string, near string"))
    near = vocab.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = stage(found.join(near, "near").join(vocab, "word").select("word", "n", "near", "near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(occurrences: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of the vocabulary with the form it is a variant of, from one row for each occurrence of a ``word``.

    Returns word, form, root (the last form of the chain that starts at the word,
    or the word itself), n, n_near (words one letter apart) and form_n.
    """
    vocab = stage(vocabulary(occurrences), "vocabulary")
    commonest = F.min(F.struct((-F.col("near_n")).alias("negated"), F.col("near")))
    near = near_words(vocab).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), commonest.alias("best"))
    is_form = -F.col("best.negated") >= ratio * F.col("n")
    formed = stage(
        vocab.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.negated")).alias("form_n"),
        ),
        "forms",
    )
    chains = formed.select("word", F.coalesce("form", "word").alias("root"))
    span = formed.agg((F.max("n") / F.min("n")).alias("span")).first().span or 1
    # Each form is at least ratio times as common, and each round doubles the steps taken.
    steps = max(1, math.ceil(math.log(span, ratio)))
    for _ in range(math.ceil(math.log2(steps))):
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("last"))
        chains = stage(chains.join(further, "root").select("word", F.col("last").alias("root")), "roots")
    return formed.join(chains, "word").select("word", "form", "root", "n", "n_near", "form_n")
