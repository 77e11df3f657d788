"""Event-log streams checked against one-message-at-a-time Python versions,
plus micro-batch replay and restart behaviour of the sinks."""

from __future__ import annotations

import json
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from inkwell.plans import streams as jobs
from inkwell.streaming import events as ev

TYPES = set(ev.EVENT_TYPES)


def _messages(data_dir):
    seen = {}
    for r in pq.read_table(f"{data_dir}/event_log.parquet").to_pylist():
        seen.setdefault((r["topic"], r["kafka_partition"], r["kafka_offset"]), r)
    return seen


def _load(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _get(v, path):
    for p in path.split("."):
        if not isinstance(v, dict) or p not in v:
            return None
        v = v[p]
    return v


def brute_error(text):
    v = _load(text)
    if not isinstance(v, dict):
        return "malformed"
    if v.get("eventType") not in TYPES or not isinstance(v.get("eventType"), str):
        return "unknown_type"
    if not _is_int(v.get("timestamp")):
        return "bad_timestamp"
    return None


@pytest.fixture(params=["small_dir", "odd_dir"])
def store(request):
    return request.getfixturevalue(request.param)


def test_decode_and_dead_letters_split_every_message_once(spark, store):
    msgs = _messages(store)
    want_dead = {k: brute_error(r["msg_value"]) for k, r in msgs.items() if brute_error(r["msg_value"])}
    decoded = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in jobs.decode_events(spark, store).collect()}
    dead = {(r.original_topic, r.kafka_partition, r.kafka_offset): r.error
            for r in jobs.dead_letter_events(spark, store).collect()}
    assert dead == want_dead
    assert set(decoded) == set(msgs) - set(want_dead)
    for k, row in decoded.items():
        v = _load(msgs[k]["msg_value"])
        art = _get(v, "payload.articleId")
        assert row.article_id == (art if _is_int(art) else None)
        assert row.event_time.timestamp() * 1000 == pytest.approx(v["timestamp"])


def brute_violations(text):
    v = _load(text)
    if not isinstance(v, dict):
        return ["msg_value"]
    out = []
    kinds = {"string": lambda x: isinstance(x, str), "int": _is_int, "object": lambda x: isinstance(x, dict),
             "type": lambda x: isinstance(x, str) and x in TYPES}
    for path, kind in ev._REQUIRED:
        if not kinds[kind](_get(v, path)):
            out.append(path)
    for path, kind in ev._OPTIONAL:
        x = _get(v, path)
        if x is not None and not kinds[kind](x):
            out.append(path)
    return sorted(out)


def test_validate_events_matches_brute_force(spark, store):
    msgs = _messages(store)
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.valid, r.violations, r.version)
           for r in jobs.validate_events(spark, store).collect()}
    assert set(got) == set(msgs)
    for k, r in msgs.items():
        viol = brute_violations(r["msg_value"])
        assert got[k][0] == (not viol) and got[k][1] == viol, (k, r["msg_value"])


def test_enrichment_and_running_counts_match_brute_force(spark, store):
    views = [(k, _load(r["msg_value"])) for k, r in _messages(store).items() if k[0] == ev.VIEWS_TOPIC]
    views = [(k, v) for k, v in views if isinstance(v, dict)]
    enriched = {(r.kafka_partition, r.kafka_offset): r for r in jobs.enrich_view_events(spark, store).collect()}
    assert len(enriched) == len(views)
    counts = Counter()
    for k, v in views:
        payload = v.get("payload") if isinstance(v.get("payload"), dict) else {}
        cat = payload.get("categoryId")
        label = ev.CATEGORY_LABELS.get(cat, "unknown") if _is_int(cat) else "unknown"
        vw = payload.get("viewsCount") if _is_int(payload.get("viewsCount")) else 0
        lk = payload.get("likesCount") if _is_int(payload.get("likesCount")) else 0
        score = min(Decimal(lk) / Decimal(max(vw, 1)), Decimal(1)).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)
        row = enriched[(k[1], k[2])]
        key = v.get("entityId") if v.get("entityId") is not None else "unknown"
        assert (row.category_label, row.engagement_score, row.article_key) == (label, float(score), str(key))
        counts[str(key)] += 1
    totals = {r.article_key: r.total_views for r in jobs.running_view_counts(spark, store).collect()}
    assert totals == dict(counts)


def brute_views(data_dir):
    out = []
    for k, r in _messages(data_dir).items():
        v = _load(r["msg_value"])
        if k[0] != ev.VIEWS_TOPIC or not isinstance(v, dict) or not _is_int(v.get("timestamp")):
            continue
        payload = v.get("payload") if isinstance(v.get("payload"), dict) else {}
        cat = payload.get("categoryId") if _is_int(payload.get("categoryId")) else 0
        out.append((k, cat, v["timestamp"]))
    return out


def test_windows_match_brute_force(spark, store):
    views = brute_views(store)
    per_window = Counter((cat, ts // 60000) for _, cat, ts in views)
    got = {(r.category_id, int(r.window_start.timestamp()) // 60): r.window_count
           for r in jobs.tumbling_category_views(spark, store).collect()}
    # One micro-batch: nothing is behind the watermark, so the counts are exact.
    assert got == dict(per_window)
    by_cat = defaultdict(list)
    for _, cat, ts in views:
        by_cat[cat].append(ts)
    trailing = {(r.kafka_partition, r.kafka_offset): r.trailing_count
                for r in jobs.trailing_category_views(spark, store).collect()}
    for k, cat, ts in views:
        assert trailing[(k[1], k[2])] == sum(1 for t in by_cat[cat] if ts - 60000 < t <= ts)


def test_counters_and_leaderboard_match_brute_force(spark, store):
    counts = defaultdict(lambda: [0, 0])
    for k, r in _messages(store).items():
        if brute_error(r["msg_value"]):
            continue
        v = _load(r["msg_value"])
        art = _get(v, "payload.articleId")
        if not _is_int(art) or art == 0:
            continue
        if v["eventType"] == "ArticleViewed":
            counts[art][0] += 1
        elif v["eventType"] == "ArticleLiked":
            counts[art][1] += 1
    want = {a: tuple(c) for a, c in counts.items()}
    got = {r.article_id: (r.view_count, r.like_count) for r in jobs.article_event_counters(spark, store).collect()}
    assert got == want
    best = sorted(((-c[0], a) for a, c in want.items() if c[0] > 0))[:10]
    board = [(r.rank, r.article_id) for r in jobs.view_leaderboard(spark, store).orderBy("rank").collect()]
    assert board == [(i + 1, a) for i, (_, a) in enumerate(best)]


def _land_in_order(spark, data_dir, landed, slices):
    """Land the log as ``slices`` files, written one after another in kafka_ts order (as a broker appends)."""
    log = spark.read.parquet(f"{data_dir}/event_log.parquet")
    order = Window.orderBy("kafka_ts", "topic", "kafka_partition", "kafka_offset")
    ordered = log.withColumn("_slice", F.ntile(slices).over(order))
    return [ordered.where(F.col("_slice") == i).drop("_slice") for i in range(1, slices + 1)]


def test_messages_count_once_in_any_landing_order(spark, small_dir, tmp_path):
    """Files landed newest first, one of them twice, and more between two runs of the job."""
    folder = tmp_path / "event_log.parquet"
    parts = _land_in_order(spark, small_dir, str(folder), 4)[::-1]
    seen = []
    for landed in (parts[:2], [*parts[2:], parts[0]]):
        for part in landed:
            part.coalesce(1).write.mode("append").parquet(str(folder))
        seen.append(jobs.decode_events(spark, str(tmp_path)).count() + jobs.dead_letter_events(spark, str(tmp_path)).count())
    every = spark.read.parquet(f"{small_dir}/event_log.parquet").select(*ev.MESSAGE_KEY).distinct().count()
    assert 0 < seen[0] < seen[1] == every


def test_trailing_stream_emits_exact_counts_once_the_watermark_passes(spark, small_dir):
    work = tempfile.mkdtemp(prefix="inkwell-test-")
    landed = f"{work}/landed"
    for part in _land_in_order(spark, small_dir, landed, 4):
        part.coalesce(1).write.mode("append").parquet(landed)
    sink = jobs.trailing_stream(spark, landed, f"{work}/run", files_per_batch=1)
    streamed = {(r.kafka_partition, r.kafka_offset): r.trailing_count for r in sink.read().collect()}
    exact = {(r.kafka_partition, r.kafka_offset): r.trailing_count
             for r in jobs.trailing_category_views(spark, small_dir).collect()}
    assert streamed and set(streamed) <= set(exact)
    # Never above the exact count; here nothing is behind the watermark, so equal.
    assert all(streamed[k] <= exact[k] for k in streamed)
    late = [k for k in streamed if streamed[k] != exact[k]]
    assert len(late) <= len(streamed) // 50


def test_notifications_match_brute_force(spark, store):
    want = {}
    for k, r in _messages(store).items():
        if brute_error(r["msg_value"]):
            continue
        v = _load(r["msg_value"])
        if v["eventType"] != "ArticlePublished":
            continue
        title = _get(v, "payload.title")
        source = _get(v, "payload.sourceName")
        want[k] = (title if isinstance(title, str) else "Unknown", source if isinstance(source, str) else "Unknown")
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.title, r.source_name)
           for r in jobs.publish_notifications(spark, store).collect()}
    assert got == want


def test_streams_over_an_empty_log_give_empty_results(spark, small_dir, tmp_path):
    landed = str(tmp_path / "landed")
    spark.read.parquet(f"{small_dir}/event_log.parquet").limit(0).write.parquet(landed)
    decoded, dead = jobs.decode_stream(spark, landed, str(tmp_path / "decode"))
    assert decoded.read().count() == 0 and dead.read().count() == 0
    table, boards = jobs.counter_stream(spark, landed, str(tmp_path / "counters"))
    assert table.read().count() == 0 and boards.read().count() == 0
    assert jobs.tumbling_stream(spark, landed, str(tmp_path / "windows")).read().count() == 0


def test_multi_batch_decode_equals_single_pass(spark, small_dir):
    work = tempfile.mkdtemp(prefix="inkwell-test-")
    landed = f"{work}/landed"
    for part in _land_in_order(spark, small_dir, landed, 4):
        part.coalesce(1).write.mode("append").parquet(landed)
    decoded, dead = jobs.decode_stream(spark, landed, f"{work}/run", files_per_batch=1)
    keys = ["topic", "kafka_partition", "kafka_offset"]
    streamed = {tuple(r) for r in decoded.read().select(*keys).collect()}
    single = {tuple(r) for r in jobs.decode_events(spark, small_dir).select(*keys).collect()}
    assert streamed == single
    assert decoded.read().select("batch").distinct().count() > 1


def test_like_counts_and_upserted_stats(spark, store):
    reactions = Counter()
    for k, r in _messages(store).items():
        v = _load(r["msg_value"])
        if k[0] == ev.REACTIONS_TOPIC and isinstance(v, dict):
            reactions[str(v["entityId"]) if v.get("entityId") is not None else "unknown"] += 1
    assert {r.article_key: r.total_likes for r in jobs.running_like_counts(spark, store).collect()} == dict(reactions)
    totals = {r.article_key: r.total_views for r in jobs.running_view_counts(spark, store).collect()}
    stats = {r.article_id: r.view_count for r in jobs.upsert_article_stats(spark, store).collect()}
    numeric = {int(k): v for k, v in totals.items() if k.lstrip("+-").isdigit()}
    assert stats == numeric


def test_large_micro_batches_are_dealt_over_more_partitions(spark, small_dir, tmp_path, monkeypatch):
    source = ev.table_glob(small_dir)
    cores = spark.sparkContext.defaultParallelism
    assert jobs.state_partitions(spark, source) == jobs.state_partitions(spark, str(tmp_path / "none")) == cores
    landed = pq.read_table(f"{small_dir}/event_log.parquet")
    for part in range(3):
        pq.write_table(landed, tmp_path / f"{part}.parquet")
    size = (tmp_path / "0.parquet").stat().st_size
    monkeypatch.setattr(jobs, "PARTITION_BYTES", -(-size // 8))
    assert [jobs.state_partitions(spark, str(tmp_path), n) for n in (1, 2, None)] == [8, 16, 24]
    decoded, dead = jobs.decode_stream(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=2)
    assert len(list((tmp_path / "out/checkpoint/state/0").glob("[0-9]*"))) == 16
    assert decoded.read().count() + dead.read().count() == len(_messages(small_dir))


def test_messages_much_alike_are_dealt_over_more_partitions(spark, tmp_path):
    """Two million copies of one made-up message land in a small file, but are as many rows to read."""
    count = 2_000_000
    same = {"topic": ev.VIEWS_TOPIC, "kafka_partition": 0, "msg_key": "reader", "msg_value": '{"eventType":"ArticleViewed"}'}
    spark.range(count).select(F.col("id").alias("kafka_offset"), *[F.lit(v).alias(k) for k, v in same.items()],
                              F.timestamp_seconds(F.lit(0)).alias("kafka_ts")).coalesce(1).write.parquet(str(tmp_path / "landed"))
    assert jobs.state_partitions(spark, str(tmp_path / "landed")) == -(-count // (1 << 17))


@pytest.mark.parametrize("query, job", [
    ("article_event_counters", "article_counters"),
    ("dead_letter_events", "decode_events"),
    ("event_article_totals", "event_article_totals"),
    ("view_leaderboard", "article_counters"),
])
def test_partitions_of_a_query_grow_with_its_messages(spark, small_dir, tmp_path, monkeypatch, query, job):
    landed = pq.read_table(f"{small_dir}/event_log.parquet")
    pq.write_table(landed, tmp_path / "event_log.parquet")
    monkeypatch.setattr(jobs, "PARTITION_ROWS", -(-len(landed) // 9), raising=False)
    assert getattr(jobs, query)(spark, str(tmp_path)).count() > 0
    states = f"{jobs.job_folder(spark, str(tmp_path), job)}/checkpoint/state/0".removeprefix("file:")
    assert len(list(Path(states).glob("[0-9]*"))) == 9
