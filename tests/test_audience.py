"""Audiences and visits against plain Python versions over the decoded events."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inkwell.operators.audience import READER_EVENTS, reader_sessions
from inkwell.operators.graph import SOURCE_AUTHORS_SQL
from inkwell.operators.patterns import WELL_READ_ARTICLES_SQL, Edge, Node, match_pattern
from inkwell.plans import audience as jobs
from inkwell.plans import graph, streams
from inkwell.streaming import events as ev
from tests.compare import assert_same, duck


@pytest.fixture(params=["small_dir", "odd_dir"])
def store(request):
    return request.getfixturevalue(request.param)


def _events(spark, store):
    return [r for r in jobs._events(spark, store).collect() if r.event_type in READER_EVENTS]


def test_author_daily_audience(spark, store):
    authors = {r["id"]: f"{r['first_name']} {r['last_name']}" for r in pq.read_table(f"{store}/authors.parquet").to_pylist()}
    writer = {r["id"]: r["author_id"] for r in pq.read_table(f"{store}/articles.parquet").to_pylist()}
    groups = defaultdict(list)
    for e in _events(spark, store):
        author = writer.get(e.article_id)
        groups[e.event_time.date(), author if author in authors else None].append(e)
    want = {k: (authors.get(k[1]), *(sum(e.event_type == t for e in g) for t in READER_EVENTS),
                len({e.user_id for e in g} - {None}), len({e.article_id for e in g} - {None})) for k, g in groups.items()}
    got = jobs.author_daily_audience(spark, store).collect()
    assert len(got) == len(want) > 0
    assert {(r.day, r.author_id): tuple(r)[2:] for r in got} == want


def test_reader_sessions(spark, store):
    readers = defaultdict(list)
    for e in _events(spark, store):
        if e.user_id is not None:
            readers[e.user_id].append(e)
    want = {}
    for user, seen in readers.items():
        seen.sort(key=lambda e: (e.event_time, e.topic, e.kafka_partition, e.kafka_offset))
        visits = []
        for e in seen:
            if not visits or e.event_time - visits[-1][-1].event_time > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(e)
        for v in visits:
            views = sum(e.event_type == "ArticleViewed" for e in v)
            want[user, v[0].event_time] = (v[-1].event_time, views, len(v) - views,
                                           len({e.article_id for e in v} - {None}), v[0].article_id)
    got = jobs.reader_sessions(spark, store).collect()
    assert len(got) == len(want) > 0
    assert {(r.user_id, r.session_start): tuple(r)[2:] for r in got} == want


def test_visits_end_after_more_than_half_an_hour(spark):
    # Made-up events of one reader: exactly 30 minutes apart, then a millisecond more.
    at = [0, 1_800_000, 3_600_001]
    events = spark.createDataFrame([("t", 0, i, "ArticleViewed", ms, i, "u") for i, ms in enumerate(at)],
                                   "topic string, kafka_partition int, kafka_offset long, event_type string, ms long, "
                                   "article_id long, user_id string").selectExpr("*", "timestamp_millis(ms) AS event_time")
    assert sorted(r.views for r in reader_sessions(events).collect()) == [1, 2]


def test_source_authors(spark, store):
    assert_same(graph.source_authors(spark, store), duck(store), SOURCE_AUTHORS_SQL)


def test_next_articles(spark, store):
    readers = defaultdict(list)
    for e in _events(spark, store):
        if e.event_type == "ArticleViewed" and e.user_id is not None and e.article_id:
            readers[e.user_id].append((e.event_time, e.topic, e.kafka_partition, e.kafka_offset, e.article_id))
    moves = defaultdict(list)
    for user, seen in readers.items():
        seen.sort()
        for a, b in zip(seen, seen[1:], strict=False):
            if b[0] - a[0] <= timedelta(minutes=30) and a[-1] != b[-1]:
                moves[a[-1], b[-1]].append(user)
    want = defaultdict(list)
    for (a, b), users in moves.items():
        want[a].append((-len(set(users)), b, len(users)))
    rows = {(a, i + 1, b, -n, m) for a, found in want.items() for i, (n, b, m) in enumerate(sorted(found)[:5])}
    assert {tuple(r) for r in jobs.next_articles(spark, store).collect()} == rows and rows


def test_reader_retention(spark, store):
    monday = lambda t: t.date() - timedelta(days=t.weekday())
    weeks = defaultdict(set)
    for e in _events(spark, store):
        if e.user_id is not None:
            weeks[e.user_id].add(monday(e.event_time))
    last, want = max(w for seen in weeks.values() for w in seen), {}
    for cohort in {min(seen) for seen in weeks.values()}:
        members = [seen for seen in weeks.values() if min(seen) == cohort]
        for later in range((last - cohort).days // 7 + 1):
            back = sum(cohort + timedelta(weeks=later) in seen for seen in members)
            want[cohort, later] = (len(members), back, 100 * back / len(members))
    got = jobs.reader_retention(spark, store).collect()
    assert {(r.cohort_week, r.weeks_later): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_event_totals_in_any_landing_order(spark, store, tmp_path):
    want = defaultdict(lambda: [0, 0, 0, 0, 0, None])
    kinds = list(streams.TOTALS.values())
    for e in jobs._events(spark, store).collect():
        if e.article_id:
            row = want[e.article_id]
            row[kinds.index(e.event_type)] += 1
            row[5] = max(row[5] or e.event_time, e.event_time)
    as_rows = lambda df: {r.article_id: list(r)[1:] for r in df.collect()}
    assert as_rows(streams.event_article_totals(spark, store)) == want
    log = ev.read_event_log(spark, store)
    for third in (2, 0, 0, 1):
        log.where(f"kafka_offset % 3 = {third}").coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
        parts = streams.article_totals_stream(spark, str(tmp_path / "landed"), str(tmp_path / "job"), files_per_batch=1)
    assert as_rows(streams.merge_totals(parts.read())) == want


def test_patterns(spark, store):
    assert_same(graph.match_pattern(spark, store), duck(store), WELL_READ_ARTICLES_SQL)
    found = match_pattern(*graph._mg(spark, store), Node("boss", "Source", F.col("country") == "UK"), [
        Edge("WORKS_FOR", Node("writer", "Author", F.col("rating") > 5), back=True), Edge("WROTE", Node("piece", "Article"))])
    assert_same(found.select("boss.name", F.col("writer.id").alias("writer"), F.col("piece.id").alias("piece")), duck(store), """
        SELECT DISTINCT s.name, w.id AS writer, a.id AS piece FROM sources s JOIN authors w ON w.source_id = s.id
        JOIN articles a ON a.author_id = w.id WHERE s.country = 'UK' AND w.rating > 5""")
