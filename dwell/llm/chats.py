"""Chat transcripts as training windows with a loss mask.

A turn becomes ``### role: text</turn>`` and a line break; control strings
inside roles and texts are escaped with backslashes, so a text can neither
end its turn nor open another and reads back unchanged.

A long conversation is cut between turns, and no window holds more tokens than
its budget.  Later windows repeat the system turn and the last turns before
them, up to a limit each; what the budget leaves is room for new turns.  The
running sum of turn tokens is divided into stretches of that room: turns within
one stretch share a window, and a turn across the end of a stretch has one of
its own.  Repeated turns are context: the loss mask covers each assistant text
once, where it is new.

Defined cases: null roles and texts are empty; a null conversation id is one
conversation; turns order by number (null first), then role and text, so
repeated rows follow each other and all stay; a turn longer than the budget
stands in a window alone, the only kind that exceeds it; a system turn too long
to repeat stands in its first window only; an empty table gives no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, with all that it repeats.
WINDOW_TOKENS = 1024
#: Earlier turns repeated as context hold at most this many tokens.
HISTORY_TOKENS = 256
#: A longer system turn is not repeated.
SYSTEM_TOKENS = 256
#: Turn numbers per block of the running sum; a conversation of any length is summed in blocks.
BLOCK_TURNS = 512

TURN_END = "</turn>"
#: A formatted turn without its end: role, up to the first colon that isn't escaped, and text.
TURN_PATTERN = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
CHARS_PER_TOKEN = 4


def escape(text: Column) -> Column:
    """Text whose control strings are broken up by backslashes."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit("###"), F.lit("\\###"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _running(turns: DataFrame) -> DataFrame:
    """Turns with the tokens before them in their conversation, and those of its system turn (0 without one)."""
    turns = turns.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    # Of turns that aren't the system's, only the order counts.
    opening = F.struct("turn", "role", F.when(F.col("role") == "system", F.col("text")).alias("text"), "tokens")
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("in_block"), F.min(opening).alias("opening"))
    by_conversation = Window.partitionBy("conv_id")
    earlier = by_conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("conv_id").alias("of"),
        F.col("block").alias("nth"),
        F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("start"),
        F.min("opening").over(by_conversation).alias("opening"),
    ).withColumn("system", F.when(F.col("opening.role") == "system", F.col("opening.tokens")).otherwise(0))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        turns.withColumn("before", before)
        .join(starts, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("block").eqNullSafe(F.col("nth")))
        .withColumn("before", F.col("start") + F.col("before"))
        .drop("block", "of", "nth", "start", "opening")
    )


def format_windows(
    turns: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    system_tokens: int = SYSTEM_TOKENS,
) -> DataFrame:
    """Training windows of rows (conv_id, turn, role, text); the budget must exceed what a window may repeat.

    Returns conv_id, window, formatted, n_context (leading turns that are
    repeated), and loss: the (start, length) in characters of each text to learn.
    """
    if window_tokens <= history_tokens + system_tokens:
        raise ValueError("history and system turn leave no room for new turns")
    head = F.concat(F.lit("### "), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    pieces = turns.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.length(head).alias("head_chars"),
        F.concat(head, escape(F.col("text")), F.lit(TURN_END + "\n")).alias("piece"),
    ).withColumn("tokens", F.ceil(F.length("piece") / CHARS_PER_TOKEN))
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    repeats_system = F.col("system") <= system_tokens
    placed = (
        _running(pieces)
        .withColumn("is_system", (F.col("before") == 0) & F.col("role").eqNullSafe("system"))
        .withColumn("room", window_tokens - history_tokens - F.when(repeats_system, F.col("system")).otherwise(0))
        .withColumn("stretch", F.floor(F.col("before") / F.col("room")))
        .withColumn("crosses", F.floor((F.col("before") + F.col("tokens") - 1) / F.col("room")) > F.col("stretch"))
        .withColumn("window", F.col("stretch") * 2 + F.col("crosses").cast("int"))
    )
    new = placed.withColumn("part", F.lit(2))
    later = (
        placed.groupBy("conv_id", "window")
        .agg(F.min("before").alias("start"), F.sum("tokens").alias("new_tokens"), *(F.first(c).alias(c) for c in ("system", "room")))
        .where("start > 0")
        .select(F.col("conv_id").alias("of"), F.col("window").alias("later"), "start", "new_tokens", "system", "room")
    )
    # A turn can precede only windows that start in its own or the next stretch of so many tokens.
    far = max(1, history_tokens)
    nearby = later.where("new_tokens <= room").withColumn("near", F.floor(F.col("start") / far)).drop("system", "room")
    here = F.floor(F.col("before") / far)
    history = (
        placed.where(~F.col("is_system"))
        .withColumn("place", F.explode(F.array(here, here + 1)))
        .join(nearby, same & (F.col("place") == F.col("near")))
        .where((F.col("before") < F.col("start")) & (F.col("start") - F.col("before") <= history_tokens))
        .withColumn("window", F.col("later"))
        .drop("of", "later", "start", "new_tokens", "place", "near")
        .withColumn("part", F.lit(1))
    )
    fits = repeats_system & (F.col("new_tokens") + F.col("system") <= window_tokens)
    system = (
        placed.where("is_system")
        .join(later.where(fits).drop("system", "room"), same)
        .withColumn("window", F.col("later"))
        .drop("of", "later", "start", "new_tokens")
        .withColumn("part", F.lit(0))
    )
    order = ["part", "before"]
    in_window = Window.partitionBy("conv_id", "window").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    learned = (F.col("part") == 2) & F.col("role").eqNullSafe("assistant")
    rows = (
        new.unionByName(history)
        .unionByName(system)
        .withColumn("at", F.coalesce(F.sum(F.length("piece")).over(in_window), F.lit(0)))
        .withColumn("start", F.when(learned, F.col("at") + F.col("head_chars")))
        .withColumn("chars", F.length("piece") - F.col("head_chars") - len(TURN_END) - 1)
    )
    packed = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct(*order, "piece", "start", "chars"))).alias("turns"),
        F.count(F.when(F.col("part") < 2, 1)).cast("int").alias("n_context"),
    )
    return packed.select(
        "conv_id",
        "window",
        F.array_join("turns.piece", "").alias("formatted"),
        "n_context",
        F.transform(
            F.filter("turns", lambda t: t.start.isNotNull()),
            lambda t: F.struct(t.start.cast("int").alias("start"), t.chars.cast("int").alias("length")),
        ).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows.

    Returns conv_id, turns (role and text in order, each once), learned (the
    texts under the loss mask, in order) and formatted_chars.
    """
    pieces = F.split("formatted", TURN_END + "\n")
    new = F.slice(pieces, F.col("n_context") + 1, F.greatest(F.size(pieces) - 1 - F.col("n_context"), F.lit(0)))
    parsed = F.transform(
        new,
        lambda p: F.struct(
            unescape(F.regexp_extract(p, TURN_PATTERN, 1)).alias("role"),
            unescape(F.regexp_extract(p, TURN_PATTERN, 2)).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda s: unescape(F.substring("formatted", s.start + 1, s.length)))
    return (
        windows.select("conv_id", "window", parsed.alias("turns"), learned.alias("learned"), F.length("formatted").alias("chars"))
        .groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("parts"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.flatten("parts.turns").alias("turns"),
            F.flatten("parts.learned").alias("learned"),
            "formatted_chars",
        )
    )


def window_digests(windows: DataFrame) -> DataFrame:
    """Counts and digests of what the windows of each conversation hold, read back from them."""
    learned = F.array_join("learned", "")
    return read_windows(windows).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
