"""Plan shape: JVM-only expressions, one JSON parse, pruned scans, bounded shuffles."""

from __future__ import annotations

from tables import data_dir

from dwell.plans import queries

ROOT = data_dir("sf0.001")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summaries_plan_has_no_python_and_few_shuffles(spark):
    plan = plan_of(queries.document_summaries(spark, ROOT))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("from_json") == 1
    assert plan.count("lengthOfJsonArray") == 1
    assert "MergingSessions" in plan
    assert plan.count("Exchange hashpartitioning") <= 4


def test_decode_filter_stays_above_the_parse(spark):
    plan = plan_of(queries.decode_messages(spark, ROOT))
    assert plan.count("from_json") == 1
    assert "Generate inline" in plan


def test_scan_reads_only_needed_columns(spark):
    df = queries.document_summaries(spark, ROOT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<line_id:bigint,value:string>" in scan


def test_top_k_is_cut_before_the_shuffle(spark):
    plan = plan_of(queries.top_documents_per_hour(spark, ROOT))
    assert "WindowGroupLimit" in plan


def test_percentiles_use_a_histogram_not_a_sort_of_visits(spark):
    plan = plan_of(queries.engaged_seconds_percentiles(spark, ROOT))
    # The window runs over (article, seconds) counts produced by an aggregate.
    assert "HashAggregate" in plan and "Window" in plan


def test_timezone_does_not_change_results(spark):
    before = sorted(map(tuple, queries.document_summaries(spark, ROOT).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(map(tuple, queries.document_summaries(spark, ROOT).collect()))
        lines_k = sorted(r.line for r in queries.summary_lines(spark, ROOT).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines_u = sorted(r.line for r in queries.summary_lines(spark, ROOT).collect())
    assert before == after
    assert lines_k == lines_u


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin") + PYTHON_NODES


def test_no_query_plans_a_cross_join_or_python(spark):
    names = [
        n for n in dir(queries)
        if not n.startswith("_") and callable(getattr(queries, n)) and getattr(queries, n).__module__ == queries.__name__
        and n not in ("log_pipeline", "typed_log_pipeline", "feed_pipeline", "summary_lines")
    ]
    assert len(names) > 40
    for name in names:
        plan = plan_of(getattr(queries, name)(spark, ROOT))
        found = [node for node in FORBIDDEN if node in plan]
        assert not found, (name, found)
