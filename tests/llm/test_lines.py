from pyspark.sql import functions as F

from dwell.llm.lines import boilerplate_lines, remove_boilerplate

SCHEMA = "doc_id long, text string, source string, gone string"


def test_common_lines_stay_in_the_first_document_only(spark):
    rows = [(i, f"own {i}\n  Share this page \n\nrare", f"s{i % 12}", "") for i in range(48)]
    rows += [(100, None, "s1", None), (101, "", None, ""), (None, "Share this page", "s2", ""), (102, "Share this page\r", None, "")]
    cleaned = {r.doc.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(cleaned) == len(rows)
    assert cleaned[0].kept_text == rows[0][1] and cleaned[0].n_removed == 0
    for i in range(1, 48):
        assert cleaned[i].kept_text == f"own {i}\n" and cleaned[i].n_removed == 2
    assert cleaned[100].kept_text is None and cleaned[101].kept_text == ""
    assert cleaned[None].kept_text == "" and cleaned[102].kept_text == ""


def test_spread_is_exact_near_the_threshold(spark):
    # Lines on 1 to 40 sites, each site repeated.
    rows = [(s, f"site{s}", n) for n in range(1, 41) for s in range(n) for _ in range(3)]
    lines = spark.createDataFrame(rows, "doc_id long, site string, line long")
    for least in (5, 10, 20):
        assert {r.line for r in boilerplate_lines(lines, least).collect()} == set(range(least, 41))


def test_sites_that_a_sketch_cannot_tell_apart(spark):
    # The first 5 bits of a site's hash are its place in the sketch; these ten sites have two places between them.
    sites = spark.range(2000).select(F.concat(F.lit("site"), "id").alias("site"))
    alike = sites.where(F.shiftrightunsigned(F.xxhash64("site"), 59) < 2).limit(10)
    lines = alike.select(F.lit(1).cast("long").alias("doc_id"), "site", F.lit(7).cast("long").alias("line"))
    assert lines.agg(F.approx_count_distinct("site", 0.2)).first()[0] < 5
    assert [r.line for r in boilerplate_lines(lines, 10).collect()] == [7]


def test_empty_table(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
