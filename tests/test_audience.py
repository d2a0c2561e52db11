"""Articles that share readers, on small made-up reading lists."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

import pandas as pd

from dwell.operators import audience


def brute_force(reads, top):
    readers = {}
    for user, article in reads:
        readers.setdefault(article, set()).add(user)
    rows = []
    for article in readers:
        shared = [(other, len(readers[article] & readers[other]), len(readers[article] | readers[other])) for other in readers if other != article]
        order = sorted((s for s in shared if s[1]), key=lambda s: (-Fraction(s[1], s[2]), -s[1], s[0]))
        rows += [(article, rank, other, n, n / either) for rank, (other, n, either) in enumerate(order[:top], 1)]
    return sorted(rows)


def test_equals_comparing_all_pairs_with_long_lists_in_blocks(spark):
    draw = random.Random(8)
    reads = {(f"u{draw.randrange(40)}", f"d{draw.randrange(60):02}") for _ in range(300)} | {("avid", f"d{n:02}") for n in range(60)}
    frame = spark.createDataFrame(sorted(reads), "user_id string, document_id string")
    assert sorted(map(tuple, audience.related_documents(frame, 4).collect())) == brute_force(reads, 4)
    counted = {(r[0], r[1]): r[2] for r in audience.shared_readers(frame, list_length=7).collect()}
    lists = [{a for u, a in reads if u == user} for user in {u for u, _ in reads}]
    for pair in itertools.combinations(sorted({a for _, a in reads}), 2):
        assert counted[pair] == sum(set(pair) <= articles for articles in lists)


def test_articles_without_common_readers_have_no_row(spark):
    frame = spark.createDataFrame([("u1", "a"), ("u2", "b")], "user_id string, document_id string")
    assert audience.related_documents(frame).isEmpty()


def test_overlap_of_busy_days_stays_within_its_error(spark):
    draw = random.Random(4)
    days = [dt.datetime(2026, 3, day, 12) for day in (2, 3)]
    visits = [(f"u{draw.randrange(40_000)}", f"d{draw.choice([1, 1, 1, 2, 2, 3])}", draw.choice(days)) for _ in range(120_000)]
    # One article with too few visits to be busy, and one with readers of its own.
    visits += [(f"u{n}", "rare", days[0]) for n in range(100)] + [(f"x{n}", "apart", days[1]) for n in range(2000)]
    frame = spark.createDataFrame(pd.DataFrame(visits, columns=["user_id", "document_id", "created_at"]))
    readers = {}
    for user, article, day in visits:
        readers.setdefault((article, day.date()), set()).add(user)
    rows = audience.audience_overlap(audience.reader_summaries(frame)).collect()
    busy = sorted((day, article) for article, day in readers if article != "rare")
    assert sorted((r.day, r.document_id, r.other_day, r.other_document_id) for r in rows) == [
        (*one, *two) for one, two in itertools.combinations(busy, 2)]
    for r in rows:
        one, two = readers[r.document_id, r.day], readers[r.other_document_id, r.other_day]
        assert abs(r.readers - len(one)) <= 0.05 * len(one) and abs(r.other_readers - len(two)) <= 0.05 * len(two)
        assert abs(r.shared_readers - len(one & two)) <= 0.05 * len(one | two)


def test_pairs_are_counted_by_number_in_the_order_of_ids(spark):
    """Ids are long, so pairs that carried them would weigh several times as much."""
    reads = spark.createDataFrame([(f"u{n % 5}", f"{n * 7919 % 101:036}") for n in range(101)], "user_id string, document_id string")
    numbered = sorted(audience.numbered_articles(reads).collect())
    assert len({r.number for r in numbered}) == 101 and [r.number for r in numbered] == sorted(r.number for r in numbered)
    plan = audience.related_documents(reads)._jdf.queryExecution().optimizedPlan()
    counted = [line for line in plan.toString().splitlines() if "Aggregate" in line and "shared_readers" in line]
    fields = {f.name for line in counted for f in reads.schema if f"{f.name}.document_id" in line}
    assert counted and not fields
