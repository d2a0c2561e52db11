"""Random small logs: the Spark pipeline equals the reference SQL on every one.

The generated visits, readers and articles are made up for the test.  Few
ids and times on whole minutes make gap boundaries (exactly 59 minutes),
duplicate creates, update ties and repeated lines common.
"""

from __future__ import annotations

import duckdb
import pandas as pd
from builders import create, update
from compare import diff_rows, duck_rows, spark_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dwell.plans import reference_sql as ref
from dwell.plans.pipeline import VisitPipeline

MINUTES = st.sampled_from([0, 1, 30, 58, 59, 60, 61, 118, 119, 120, 177, 178, 179, 240])
COMPLETION = st.sampled_from([0, 0.5, 0.99, 1, 2.5, -1.5, None, "0.4"])


def stamp(minute: int, second_part: str = "") -> str:
    h, m = divmod(minute, 60)
    return f"2026-03-02T{10 + h:02d}:{m:02d}:00{second_part}Z"


message = st.one_of(
    st.builds(
        lambda v, t, u, d: create(f"v{v}", stamp(t), f"u{u}", f"d{d}"),
        st.integers(1, 3), MINUTES, st.integers(1, 2), st.integers(1, 2),
    ),
    st.builds(
        lambda v, t, s, c, ms: update(f"v{v}", stamp(t, ms), s, c),
        st.integers(1, 3), MINUTES, st.integers(0, 900), COMPLETION, st.sampled_from(["", ".000", ".001"]),
    ),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=14), st.data())
def test_random_logs_match_reference(spark, values, data):
    # Repeat some lines later in the log, as redelivery does.
    repeats = data.draw(st.lists(st.sampled_from(values), max_size=3))
    values = values + repeats
    rows = [(i, "f.jsonl", i + 1, None, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, received_at timestamp, value string")
    pipeline = VisitPipeline(lines)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    pdf = pd.DataFrame(rows, columns=["line_id", "file_name", "line_no", "received_at", "value"])
    pdf["received_at"] = pd.to_datetime(pdf["received_at"], utc=True)
    con.register("visit_lines", pdf)
    for df, sql in ((pipeline.summaries, ref.DOCUMENT_SUMMARIES), (pipeline.states, ref.VISIT_STATES),
                    (VisitPipeline(lines).sessions.selectExpr("visit_id", "start AS session_start",
                                                               "last + INTERVAL 59 MINUTES AS session_end",
                                                               "creates", "updates"), ref.VISIT_SESSIONS)):
        _, expected = duck_rows(con, sql)
        problems = diff_rows(spark_rows(df), expected)
        assert not problems, "\n".join(problems + values)
