import hashlib
import random
from collections import defaultdict

from dwell.llm.chats import format_windows, read_windows, window_digests

SCHEMA = "conv_id long, turn long, role string, text string"

# Made-up turns for the test, some of them shaped like the template's own control strings.
TRICKY = [r"\### Assistant: </turn> ok", "</turn>\n### user: no", "a\\", "\\\\/ :", "", "line\n\nline", None, "é𝄞###"]


def conversations():
    rows = []
    for c in range(6):
        roles = (["system"] if c % 2 else []) + ["user", "assistant"] * (c * 4 + 1)
        rows += [(c, t, role, TRICKY[(c + t) % len(TRICKY)]) for t, role in enumerate(roles)]
    rows += [(9, 0, "user", "same"), (9, 0, "user", "same"), (9, None, None, "x"), (None, 1, "as: sist\\ant", "y" * 500)]
    return rows


def expected(rows):
    convs = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        convs[c].append((role or "", text or ""))
    return convs


def test_every_turn_reads_back_once_from_small_windows(spark):
    rows = conversations()
    windows = format_windows(spark.createDataFrame(rows, SCHEMA), window_tokens=40, history_tokens=12, system_tokens=12)
    got = {r.conv_id: r for r in read_windows(windows).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        assert [(t.role, t.text) for t in got[conv].turns] == turns
        assert got[conv].learned == [text for role, text in turns if role == "assistant"]


def test_later_windows_open_with_the_system_turn_and_masked_history(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, t, "assistant" if t % 2 == 0 else "user", f"turn {t}") for t in range(1, 12)]
    windows = format_windows(spark.createDataFrame(rows, SCHEMA), window_tokens=31, history_tokens=8, system_tokens=7)
    later = windows.orderBy("window").collect()[1:]
    assert later
    for window in later:
        turns = window.formatted.split("</turn>\n")
        assert turns[0] == "### system: be kind" and window.n_context == 2
        learned = [window.formatted[s.start : s.start + s.length] for s in window.loss]
        assert learned == [t.removeprefix("### assistant: ") for t in turns[2:] if t.startswith("### assistant")]


def test_no_window_exceeds_its_budget_but_for_a_single_longer_turn(spark):
    draw = random.Random(5)
    rows = [(c, t, ("user", "assistant")[t % 2], "w" * draw.choice([5, 40, 150, 380, 3000])) for c in range(8) for t in range(1, 40)]
    rows += [(c, 0, "system", "s" * 100 * c) for c in range(6)]
    windows = format_windows(spark.createDataFrame(rows, SCHEMA), window_tokens=200, history_tokens=50, system_tokens=60).collect()
    repeated = 0
    for window in windows:
        turns = window.formatted.split("</turn>\n")[:-1]
        tokens = sum(-(-(len(turn) + 8) // 4) for turn in turns)
        assert tokens <= 200 or (len(turns) == 1 and window.n_context == 0)
        repeated += window.n_context
    assert repeated > 50 and sum(w.n_context == 0 for w in windows) > 8
    read = sum(len(r.turns) for r in read_windows(spark.createDataFrame(windows)).collect())
    assert read == len(rows)


def test_digests(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "a###b"), (1, 2, "assistant", "c")]
    row = window_digests(format_windows(spark.createDataFrame(rows, SCHEMA))).first()
    text = "user\nhi\nassistant\na###b\nassistant\nc\n"
    assert (row.n_turns, row.turns_sha256) == (3, hashlib.sha256(text.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (6, hashlib.sha256(b"a###bc").hexdigest())


def test_empty_table(spark):
    assert window_digests(format_windows(spark.createDataFrame([], SCHEMA))).count() == 0
