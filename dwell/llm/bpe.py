"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Merging pairs one at a time takes more than linear time on long words.  Here
an Aho-Corasick automaton over the vocabulary (bytes written as Latin-1
characters) gives the longest token at each position, and the encoder takes
tokens from left to right.  A token may follow another only if BPE, given
the two as one string, would leave the border between them alone; that
depends on the two tokens only and is remembered.  Where no token fits, the
encoder takes the last one back and tries a shorter one, and never tries a
position again that failed before.  The result is what merging would give.

Defined cases: a null or empty text has no ids; control strings of special
tokens are ordinary text; repeated rows each get their ids; an empty table
gives an empty result; extra columns stay, but for those named ids or decoded
in any letter case, whose place the results take.  A task holds a million
characters, or one text if that is longer, and some 15 times that in memory.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.llm.staging import read_table

#: How the public rank files split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Words, and borders of two tokens, that a task remembers; with the vocabulary about 90 MB.
REMEMBERED_WORDS = 200_000
REMEMBERED_BORDERS = 1 << 17
#: Texts are handled so many characters at a time.
SLICE_CHARS = 1_000_000

#: A function of Arrow batches, and the schema of its results.
Step = tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], T.StructType]


class BytePairEncoder:
    """Encodes and decodes with one table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.halves = lru_cache(None)(self._halves)
        self.shorter = lru_cache(None)(self._shorter)
        self.border_holds = lru_cache(REMEMBERED_BORDERS)(self._border_holds)
        self.words: dict[str, bytes] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one; None for a single byte."""
        text = self.tokens[token]
        for cut in range(1, len(text)):
            left, right = self.ranks.get(text[:cut]), self.ranks.get(text[cut:])
            if left is not None and right is not None and max(left, right) < token and self._border_holds(left, right, token):
                return left, right
        return None

    def _shorter(self, token: int) -> int | None:
        """The longest token that this one starts with, besides itself."""
        text = self.tokens[token]
        return next((r for n in range(len(text) - 1, 0, -1) if (r := self.ranks.get(text[:n])) is not None), None)

    def _border_holds(self, left: int, right: int, below: int | None = None) -> bool:
        """Whether merges of a rank under ``below`` (or any) leave the border of two tokens alone.

        Undoes the merges next to the border, last first.  At each step the two
        pieces at the border stand side by side until one of them is merged into
        the piece it was just cut from; if they can merge with each other before,
        the border goes.  Of equal merges BPE does the one further left first.
        """
        left_until = right_until = float("inf") if below is None else below
        while True:
            merged = self.ranks.get(self.tokens[left] + self.tokens[right])
            if merged is not None and merged < left_until and merged <= right_until and merged != below:
                return False
            # Single bytes are there from the start.
            cut_left, cut_right = self.halves(left), self.halves(right)
            if cut_left and (not cut_right or left >= right):
                left, left_until = cut_left[1], left
            elif cut_right:
                right, right_until = cut_right[0], right
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one piece of split text."""
        if (whole := self.ranks.get(word)) is not None:
            return [whole]
        longest = [0] * len(word)
        for end, (before, token) in self.automaton.iter(word.decode("latin-1")):
            longest[end - before] = token
        lengths, border_holds, length = self.lengths, self.border_holds, len(word)
        ids: list[int] = []
        failed: set[int] = set()
        at, token, last = 0, longest[0], None
        while True:
            while token is not None:
                end = at + lengths[token]
                if (last is None or border_holds(last, token)) and end not in failed:
                    break
                token = self.shorter(token)
            if token is None:
                failed.add(at)
                token = ids.pop()
                at -= lengths[token]
                last = ids[-1] if ids else None
            else:
                ids.append(token)
                if end == length:
                    return ids
                at, last, token = end, token, longest[end]

    def _new_word(self, word: str) -> bytes:
        if len(self.words) >= REMEMBERED_WORDS:
            self.words.clear()
        ids = self.words[word] = array("i", self.encode_word(word.encode())).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        known, new = self.words.get, self._new_word
        return np.frombuffer(b"".join([known(word) or new(word) for word in SPLIT.findall(text)]), dtype=np.int32)

    def forget(self) -> None:
        """Give back the memory of all that was remembered; a worker outlives its task."""
        self.words.clear()
        self.border_holds.cache_clear()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file's content."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(1)
def encoder(ranks: bytes) -> BytePairEncoder:
    """The encoder of a rank file's content, made once in each worker."""
    return BytePairEncoder(parse_ranks(ranks))


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file, from the driver's ``TOKENIZER_DIR`` unless a folder is given; under a megabyte."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def slices(sizes: np.ndarray, most: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive rows of together about ``most`` characters, at least one row each."""
    start, total = 0, 0
    for row, size in enumerate(sizes):
        if row > start and total + size > most:
            yield slice(start, row)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def _encoding(rows: T.StructType, ranks: Broadcast[bytes]) -> Step:
    """What takes rows with ``text`` to rows with ``ids`` in its place."""
    schema = T.StructType([f for f in rows if f.name.lower() not in ("text", "ids")])
    schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks.value)
        encode_one = coder.encode
        for batch in batches:
            for rows in slices(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy()):
                part = batch.slice(rows.start, rows.stop - rows.start)
                flat: list[np.ndarray] = []
                ends = [0]
                for text in part["text"]:
                    ids = encode_one(text.as_py() or "")
                    flat.append(ids)
                    ends.append(ends[-1] + len(ids))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(flat)))
                yield pa.RecordBatch.from_arrays([part[f.name] for f in schema[:-1]] + [ids], names=schema.names)
        coder.forget()

    return encode, schema


def _decoding(rows: T.StructType, ranks: Broadcast[bytes]) -> Step:
    """What adds to rows with ``ids`` the bytes that these stand for."""
    schema = T.StructType([f for f in rows if f.name.lower() != "decoded"]).add("decoded", T.BinaryType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(ranks.value).items()}
        for batch in batches:
            lists = batch["ids"]
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for rows in slices(sizes):
                part = batch.slice(rows.start, rows.stop - rows.start)
                decoded = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else ())) for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays(
                    [part[f.name] for f in schema[:-1]] + [pa.array(decoded, pa.binary())], names=schema.names
                )

    return decode, schema


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Rows with the token ids of their ``text`` in ``ids``, an array of int in the text's place."""
    return docs.mapInArrow(*_encoding(docs.schema, docs.sparkSession.sparkContext.broadcast(ranks)))


def decode_ids(rows: DataFrame, ranks: bytes) -> DataFrame:
    """Rows with the bytes that their ``ids`` stand for, in ``decoded``."""
    return rows.mapInArrow(*_decoding(rows.schema, rows.sparkSession.sparkContext.broadcast(ranks)))


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The same as ``decode_ids`` of ``encode_texts``, with one Python worker for both in each task instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    encode, coded = _encoding(docs.schema, shared)
    decode, schema = _decoding(coded, shared)
    return docs.mapInArrow(lambda batches: decode(encode(batches)), schema)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, number of tokens, and digests of the ids and of the bytes they decode to."""
    coded = encode_and_decode(docs.select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the tokens of every document's whole text."""
    return token_digests(read_table(spark, root, "documents"), read_ranks())
