"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for those that no pattern knows.

The patterns find assignments to telling names, access keys and long hex
strings.  The field tags every token of a text as the beginning or inside of a
secret, or as outside.  It looks at the token's shape, at the words and signs
around it, and at how much of the whole file is digits and signs.  It learns
from a bounded number of texts (:data:`TRAINING_TEXTS`), in which the patterns
say what is secret.  Texts with secrets are shown again with random ones of
other lengths and letters in their place, and half of the examples hide the
words and signs around, so that a secret can also be known by its looks alone.

Tags are those of the best path (Viterbi).  Nearly every token scores so well as
outside that no neighbour could change its tag; such tokens are settled at
once, and paths are searched only through the stretches between them.

Defined cases: a null or empty text has no secrets; repeated rows each get
their spans; an empty table gives an empty result and an untrained field adds
nothing; extra columns are ignored.  Texts are handled a few megabytes at a
time; one longer text needs about 50 times its size in memory.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.arrays import runs, text_slices
from dwell.llm.staging import read_table

ASSIGNMENT = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
SHORTEST_ASSIGNED = 6
#: Kinds of spans; those of one start stand in this order.
ASSIGN, ACCESS, HEX, TAGGED = KINDS = ("assign", "access", "hex", "tagged")

#: What random secrets are made of in the texts that the field learns from.
SECRET_LETTERS = (ascii_letters + digits, ascii_letters + digits, digits + "abcdef", ascii_lowercase + digits, ascii_letters + digits + "-_/+")

#: Texts that the field learns from at most, secrets taken from each, and examples in all.
TRAINING_TEXTS = 20_000
SECRETS_PER_TEXT = 6
TRAINING_EXAMPLES = 4_000
#: Tokens of an example on either side of its middle.
REACH = 5
TRAINING_STEPS = 60

OUTSIDE, BEGIN, INSIDE = range(3)

# Classes of bytes, each counted in 12 bits of one sum.
_DIGIT, _UPPER, _LOWER, _HEX, _CHANGE = (1 << 12 * n for n in range(5))
_LONGEST = 4095
_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_.-", *range(128, 256)]] = True
_COUNTED = np.zeros(256, np.int64)
_COUNTED[48:58] += _DIGIT + _HEX
_COUNTED[65:91] += _UPPER
_COUNTED[97:123] += _LOWER
_COUNTED[97:103] += _HEX
_SIGNS = np.zeros(256, np.int64)
for _nth, _signs in enumerate((b"=:", b"\"'`", b"\n", b"#$%&*()<>[]{}|,;!?")):
    _SIGNS[list(_signs)] = 1 << 12 * _nth

#: Number of values of each feature; the first four look at the token and its file, the others around it.
FEATURE_SIZES = (512, 128, 128, 128, 4096, 4096, 4096, 4096, 256)
OWN_FEATURES = 4
_FEATURE_STARTS = np.cumsum((0, *FEATURE_SIZES))[:-1]


class Field(NamedTuple):
    """Scores of each feature for beginning and inside against outside, and of each tag after each."""

    weights: np.ndarray
    follows: np.ndarray


class Tokens(NamedTuple):
    """Tokens of some texts: the text, first byte and end of each, and its features."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def base_spans(text: str) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, start of the secret itself) of what the patterns find, by start and kind."""
    found = [(m.start(), ASSIGN, m.end(), m.start(2)) for m in ASSIGNMENT.finditer(text) if m.end() - m.start(2) >= SHORTEST_ASSIGNED]
    found += [(m.start(), ACCESS, m.end(), m.start()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), HEX, m.end(), m.start()) for m in HEX_STRING.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def _totals(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Tokens of texts given as bytes, with the features that the field looks at."""
    found = runs(data, _TOKEN[data], offsets)
    row, start, end = found.row, found.start, found.end
    counted = _COUNTED[data]
    changes = np.zeros(len(data), np.int64)
    changes[1:] = (counted[1:] & (_DIGIT | _UPPER | _LOWER)) != (counted[:-1] & (_DIGIT | _UPPER | _LOWER))
    total = _totals(counted + changes * _CHANGE)
    counts = total[end] - total[start]
    figures, upper, lower, hexes, change = ((counts >> 12 * n) & _LONGEST for n in range(5))
    length = end - start
    counts_hold = length <= _LONGEST
    size = np.minimum(15, (2 * np.log2(length)).astype(np.int64))
    signs = figures + upper + lower < length
    shape = (figures > 0) + 2 * (upper > 0) + 4 * (lower > 0) + 8 * signs + 16 * (hexes == length)
    shape = np.where(counts_hold, shape, 0)
    # What of the file is digits and signs, rounded down to eighths.
    plain = _totals((counted & (_UPPER | _LOWER) != 0) | (data >= 128) | (data == 32))
    share = 8 - 8 * (plain[offsets[1:]] - plain[offsets[:-1]]) // np.maximum(1, np.diff(offsets))
    between = _totals(_SIGNS[data])
    n = len(row)
    same = np.zeros(n + 1, bool)
    same[1:n] = row[1:] == row[:-1]
    # Signs between a token and the one before, or the start of the text, and after the last one.
    opened = np.where(same[:n], np.concatenate([[0], end[:-1]])[:n], offsets[row])
    signs_before = between[start] - between[opened]
    gap = sum(((signs_before >> 12 * k) & _LONGEST > 0).astype(np.int64) << k for k in range(4))
    gap_after = np.concatenate([gap[1:], [0]])[:n] * same[1:]
    word = (found.hash >> np.uint64(40)).astype(np.int64)
    before = np.concatenate([[0], word[:-1]])[:n] * same[:n]
    second = np.concatenate([[0], before[:-1]])[:n] * same[:n]
    after = np.concatenate([word[1:], [0]])[:n] * same[1:]
    features = np.stack(
        [
            size * 32 + shape,
            size * 8 + np.minimum(7, 8 * change // length) * counts_hold,
            size * 8 + np.minimum(7, 8 * figures // length) * counts_hold,
            size * 8 + np.minimum(7, share)[row],
            before % 4096,
            (before * 31 + gap) % 4096,
            second % 4096,
            after % 4096,
            gap * 16 + gap_after,
        ]
    )
    return Tokens(row, start, end, features + _FEATURE_STARTS[:, None])


def _secrets(text: str) -> list[tuple[int, int]]:
    """Start and end of the secrets that the patterns find, none within another."""
    places: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for _, _, end, start in base_spans(text)):
        if not places or start >= places[-1][1]:
            places.append((start, end))
    return places


def _varied(text: str, places: list[tuple[int, int]], draw: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """The text with a random string in place of each secret, and where those are."""
    parts, moved, at, size = [], [], 0, 0
    for start, end in places:
        secret = "".join(draw.choices(draw.choice(SECRET_LETTERS), k=draw.randint(14, 48)))
        parts += [text[at:start], secret]
        size += start - at + len(secret)
        moved.append((size - len(secret), size))
        at = end
    return "".join([*parts, text[at:]]), moved


def gold_tags(found: Tokens, offsets: np.ndarray, texts: list[str], secrets: list[list[tuple[int, int]]]) -> np.ndarray:
    """The tags of tokens in texts whose secrets are known."""
    tags = np.full(len(found.row), OUTSIDE)
    for offset, text, places in zip(offsets, texts, secrets, strict=False):
        for start, end in places:
            first = offset + len(text[:start].encode())
            last = first + len(text[start:end].encode())
            inside = np.arange(np.searchsorted(found.end, first, "right"), np.searchsorted(found.start, last))
            tags[inside] = INSIDE
            tags[inside[:1]] = BEGIN
    return tags


def _lists(rows: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1).astype(np.int32)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of tokens around secrets, and around the most striking other token of each text."""
    for batch in batches:
        for data, offsets in text_slices(batch["text"]):
            texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            secrets = [_secrets(text) for text in texts]
            others = [_varied(text, places, random.Random(len(text))) for text, places in zip(texts, secrets, strict=True) if places]
            texts += [text for text, _ in others]
            coded = [text.encode() for text in texts]
            offsets = np.cumsum([0, *map(len, coded)])
            found = tokens(np.frombuffer(b"".join(coded), np.uint8), offsets)
            if len(found.row) <= 2 * REACH:
                continue
            tags = gold_tags(found, offsets, texts, secrets + [places for _, places in others])
            length = found.end - found.start + 20 * (found.features[2] % 8 > 0)
            order = np.lexsort((found.start, -length, tags != BEGIN, found.row))
            nth = np.arange(len(order)) - np.searchsorted(found.row[order], found.row[order])
            middle = np.clip(order[nth < np.where(tags[order] == BEGIN, SECRETS_PER_TEXT, 1)], REACH, len(order) - REACH - 1)
            span = middle[:, None] + np.arange(-REACH, REACH + 1)
            columns = [(tags[span] == BEGIN).any(axis=1), found.features[:, span].transpose(1, 0, 2).reshape(len(span), -1), tags[span]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *map(_lists, columns[1:])], names=["secret", "features", "tags"])


def fit_field(docs: DataFrame) -> Field:
    """A field fitted to examples from at most :data:`TRAINING_TEXTS` texts of (doc_id, text)."""
    code = F.xxhash64("doc_id")
    last = docs.select(code.alias("code")).orderBy("code").limit(TRAINING_TEXTS).agg(F.max("code")).first()[0]
    if last is None:
        return Field(np.zeros((sum(FEATURE_SIZES), 3)), np.zeros((3, 3)))
    examples = docs.where(code <= last).select("text").mapInArrow(_examples, "secret boolean, features array<int>, tags array<int>")
    secret, other = (
        examples.where(F.col("secret") == kind).orderBy(F.xxhash64("features")).limit(TRAINING_EXAMPLES // 2).toArrow()
        for kind in (True, False)
    )
    table = pa.concat_tables([secret, other])
    width = 2 * REACH + 1
    features = np.array(table["features"].to_pylist(), np.int64).reshape(-1, len(FEATURE_SIZES), width)
    return fit_examples(features, np.array(table["tags"].to_pylist(), np.int64).reshape(-1, width))


def fit_examples(features: np.ndarray, tags: np.ndarray) -> Field:
    """Fit weights to examples (example, feature, token) by steps along the gradient of their likelihood."""
    count, kinds, width = features.shape
    size = sum(FEATURE_SIZES)
    weights, follows = np.zeros((size, 3)), np.zeros((3, 3))
    if not count or not (tags != OUTSIDE).any():
        return Field(weights, follows)
    # One more copy of each example, in which only the token itself and its file are seen.
    hidden = np.where(np.arange(kinds)[None, :, None] < OWN_FEATURES, features, size)
    features, tags = np.concatenate([features, hidden]), np.concatenate([tags, tags])
    flat = features.transpose(0, 2, 1).reshape(-1)
    truth = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    steps = [np.full((size + 1, 3), 1e-8), np.full((3, 3), 1e-8)]
    weights = np.zeros((size + 1, 3))
    for _ in range(TRAINING_STEPS):
        scores = weights[flat].reshape(-1, width, kinds, 3).sum(axis=2)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, width):
            forward[:, t] = np.logaddexp.reduce(forward[:, t - 1, :, None] + follows, axis=1) + scores[:, t]
            back = width - 1 - t
            backward[:, back] = np.logaddexp.reduce(follows + (scores[:, back + 1] + backward[:, back + 1])[:, None], axis=2)
        whole = np.logaddexp.reduce(forward[:, -1], axis=1)
        shares = np.exp(forward + backward - whole[:, None, None])
        joint = forward[:, :-1, :, None] + follows + (scores[:, 1:] + backward[:, 1:])[:, :, None]
        moved = pairs - np.exp(joint - whole[:, None, None, None]).sum(axis=(0, 1)) - 0.1 * follows
        missing = np.repeat((truth - shares).reshape(-1, 3), kinds, axis=0)
        pull = np.stack([np.bincount(flat, missing[:, tag], size + 1) for tag in range(3)], axis=1) - 0.1 * weights
        pull[size] = 0
        for held, step, gradient in ((weights, steps[0], pull), (follows, steps[1], moved)):
            step += gradient**2
            held += 0.3 * gradient / np.sqrt(step)
    return Field(weights[:size], follows)


def best_tags(field: Field, found: Tokens) -> np.ndarray:
    """The best tags of all tokens."""
    tags = np.full(len(found.row), OUTSIDE)
    weights = (field.weights - field.weights[:, :1]).astype(np.float32)
    scores = np.zeros((len(found.row), 3), np.float32)
    for feature in found.features:
        scores += weights[feature]
    # What a tag can gain from its neighbours at most, compared with being outside.
    follows = field.follows.astype(np.float32)
    gain = (follows - follows[:, :1]).max(axis=0) + (follows - follows[:1]).max(axis=1)
    open_at = np.flatnonzero((scores + gain)[:, 1:].max(axis=1, initial=-1) >= 0)
    if not len(open_at):
        return tags
    # Stretches of open tokens; what stands around them is outside.
    breaks = np.flatnonzero((np.diff(open_at) > 1) | (np.diff(found.row[open_at]) > 0)) + 1
    first = open_at[np.concatenate([[0], breaks])]
    length = np.diff(np.concatenate([[0], breaks, [len(open_at)]]))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    best = scores[first] + follows[OUTSIDE]
    came: list[np.ndarray] = []
    ends = np.empty((len(first), 3), np.float32)
    for t in range(1, int(length[0]) + 1):
        going = int(np.searchsorted(-length, -t))
        ends[going : len(best)] = best[going:]
        reached = best[:going, :, None] + follows
        came.append(reached.argmax(axis=1))
        best = reached.max(axis=1) + scores[first[:going] + t] if going else best[:0]
    tag = (ends + follows[:, OUTSIDE]).argmax(axis=1)
    for t in range(int(length[0]) - 1, -1, -1):
        here = int(np.searchsorted(-length, -t))
        tags[first[:here] + t] = tag[:here]
        if t:
            longer = came[t - 1]
            tag[: len(longer)] = longer[np.arange(len(longer)), tag[: len(longer)]]
    return tags


def _tagged_spans(tags: np.ndarray, found: Tokens) -> Iterator[tuple[int, int, int]]:
    """(text, first byte, end) of each secret that the tags mark."""
    marked = np.flatnonzero(tags != OUTSIDE)
    opens = np.ones(len(marked), bool)
    opens[1:] = (np.diff(marked) > 1) | (np.diff(found.row[marked]) > 0) | (tags[marked[1:]] == BEGIN)
    firsts = np.flatnonzero(opens)
    lasts = np.concatenate([firsts[1:], [len(marked)]]) - 1
    for first, last in zip(marked[firsts], marked[lasts[: len(firsts)]], strict=True):
        yield int(found.row[first]), int(found.start[first]), int(found.end[last])


def find_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, spans) of every text: kind, start and end in characters, by start and kind.

    Spans of the field are added where they touch none of the patterns' spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch["text"]):
                texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                spans = [[(start, kind, end) for start, kind, end, _ in base_spans(text)] for text in texts]
                found = tokens(data, offsets)
                for row, first, last in _tagged_spans(best_tags(shared.value, found), found):
                    start = len(data[offsets[row] : first].tobytes().decode())
                    end = start + len(data[first:last].tobytes().decode())
                    if all(end <= a or b <= start for a, _, b in spans[row]):
                        spans[row].append((start, TAGGED, end))
                rows = [
                    [{"kind": kind, "start": start, "end": end} for start, kind, end in sorted(some, key=lambda s: (s[0], KINDS.index(s[1])))]
                    for some in spans
                ]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(rows)), pa.array(rows, kind)], names=["doc_id", "spans"])
                done += len(rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the patterns' spans, and all spans as text."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != TAGGED)
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def scanned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document's whole text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return secret_digests(find_secrets(docs, fit_field(docs)))
