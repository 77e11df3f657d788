"""Output topics and the trailing stream over files that land bit by bit, with restarts in between."""

import json
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from inkwell.plans import documents, streams
from inkwell.sources.tables import load_documents
from inkwell.streaming import events as ev
from inkwell.streaming import topics


def land(log, folder, parts):
    """Functions that land the log's rows in order, a file each."""
    bounds = [None, *log.approxQuantile("at", [i / parts for i in range(1, parts)], 0), None]
    for low, high in zip(bounds, bounds[1:], strict=False):
        part = log.where((F.lit(low is None) | (F.col("at") >= F.lit(low or 0))) & (F.lit(high is None) | (F.col("at") < F.lit(high or 0))))
        part.drop("at").coalesce(1).write.mode("append").parquet(folder)
        yield


def in_order(spark, data_dir):
    return ev.read_event_log(spark, data_dir).withColumn("at", F.unix_micros("kafka_ts").cast("double"))


def views(spark, data_dir):
    """The view messages that are JSON objects, once each."""
    found = {}
    for r in in_order(spark, data_dir).where(F.col("topic") == ev.VIEWS_TOPIC).orderBy("kafka_ts").collect():
        try:
            body = json.loads(r.msg_value)
        except ValueError:
            continue
        if isinstance(body, dict):
            found.setdefault((r.kafka_partition, r.kafka_offset), (r, body))
    return found


def test_view_topics_hold_every_view_once_after_a_restart(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    for _ in land(in_order(spark, small_dir), f"{store}/landed", 2):
        got = streams.publish_view_topics(spark, store, files_per_batch=1, source=f"{store}/landed").collect()
    found = views(spark, small_dir)
    want = Counter("unknown" if b.get("entityId") is None else str(b["entityId"]) for _, b in found.values())
    assert {r.article_key: (r.enriched_messages, r.last_total) for r in got} == {k: (n, n) for k, n in want.items()}
    assert all(json.loads(r.last_message)["articleId"] == r.article_key for r in got)

    out = streams.job_folder(spark, store, "publish_view_topics")
    sent = topics.TopicWriter(spark, f"{out}/views/topic").read().collect()
    added = {"enriched", "categoryLabel", "engagementScore", "processedAt"}
    assert {r.topic for r in sent} == {topics.ENRICHED_VIEWS}
    bare = lambda body: json.dumps({k: v for k, v in body.items() if k not in added}, sort_keys=True)
    assert Counter(bare(json.loads(r.value)) for r in sent) == Counter(bare(b) for _, b in found.values())
    assert all(added <= json.loads(r.value).keys() for r in sent)


def test_trailing_stream_gives_each_message_one_row_across_a_restart(spark, mid_dir, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "job")
    for _ in land(in_order(spark, mid_dir), landed, 4):
        sink = streams.trailing_stream(spark, landed, out, files_per_batch=1)
    got = {}
    for r in sink.read().collect():
        assert (r.kafka_partition, r.kafka_offset) not in got
        got[r.kafka_partition, r.kafka_offset] = r
    exact = {(r.kafka_partition, r.kafka_offset): r for r in streams.trailing_category_views(spark, mid_dir).collect()}
    # Messages that come more than two minutes behind the greatest time before them are late.
    late, greatest = [], None
    for place, (row, body) in sorted(views(spark, mid_dir).items(), key=lambda x: x[1][0].kafka_ts):
        if place in exact:
            time = exact[place].event_time
            if greatest and time < greatest - timedelta(minutes=2):
                late.append(exact[place])
            greatest = max(greatest or time, time)
    missing = {p for p, r in exact.items() if p not in got and r.event_time < greatest - timedelta(minutes=2)}
    assert len(got) > 1000 and missing <= {(r.kafka_partition, r.kafka_offset) for r in late}
    for place, r in got.items():
        near = sum(x.category_id == r.category_id and r.event_time - timedelta(minutes=1) < x.event_time <= r.event_time for x in late)
        assert exact[place].trailing_count - near <= r.trailing_count <= exact[place].trailing_count
    sent = topics.TopicWriter(spark, f"{out}/topic").read().collect()
    assert len(sent) == len(got) and all(json.loads(r.value)["category_id"] == int(r.key) for r in sent)


def test_searches_follow_a_changed_collection(spark, small_dir, tmp_path):
    docs = load_documents(spark, small_dir)
    docs.write.parquet(str(tmp_path / "article_docs.parquet"))
    before = documents.search_excluding(spark, str(tmp_path)).count()
    docs.withColumn("id", F.reverse("id")).write.mode("append").parquet(str(tmp_path / "article_docs.parquet"))
    assert documents.search_excluding(spark, str(tmp_path)).count() == 2 * before > 0
