"""Versions of documents, against a plain replay of the change feed."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from inkwell.operators import edits, history
from inkwell.plans import edits as jobs
from inkwell.sources.tables import load_documents, read_table

START = datetime(2024, 5, 1, tzinfo=timezone.utc)
DOCS = "id string, title string, metrics struct<views: bigint, likes: bigint>"
CHANGES = ("change_id bigint, seq bigint, op string, doc_id string, changed_at timestamp, document string, "
           "views_inc bigint, likes_inc bigint")


def whole(body):
    body = body or {}
    metrics, metadata = body.get("metrics") or {}, body.get("metadata") or {}
    return {"title": body.get("title"), "category": body.get("category"), "views": metrics.get("views"),
            "likes": metrics.get("likes"), "isActive": metadata.get("isActive")}


def replay(docs, changes):
    """``{doc_id: [(change_id, op, state or None, changed_at), ...]}``, one entry per version."""
    versions = {d["id"]: [(None, None, whole(d), None)] for d in docs}
    first = {d["id"]: 0 for d in docs}
    for c in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["seq"], c["change_id"])):
        past = versions.get(c["doc_id"], [])
        state = past[-1][2] if past else None
        body = json.loads(c["document"]) if c["document"] else {}
        op = c["op"]
        if (op == "insert") == (state is not None) and op != "upsert":
            continue
        if op == "delete":
            after = None
        elif op in ("insert", "replace", "upsert"):
            after = whole(body)
        elif op == "update":
            given = {**body, **(body.get("metrics") or {}), **(body.get("metadata") or {})}
            after = {k: given.get(k, v) for k, v in state.items()}
        else:
            after = {**state, **{k: (state[k] or 0) + (c[f"{k}_inc"] or 0) for k in ("views", "likes")}}
        versions.setdefault(c["doc_id"], past).append((c["change_id"], op, after, c["changed_at"]))
        first.setdefault(c["doc_id"], 1)
    return versions, first


def expected_rows(docs, changes):
    versions, first = replay(docs, changes)
    rows = []
    for doc_id, past in versions.items():
        ends = [v[3] for v in past[1:]] + [None]
        for n, ((change_id, op, state, begin), end) in enumerate(zip(past, ends), first[doc_id]):
            fields = tuple(state.values()) if state else (None,) * 5
            rows.append((doc_id, n, change_id, op, state is not None, *fields, begin, end))
    return rows


def utc(rows):
    return sorted((tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("store", ["mid_dir", "odd_dir"])
def test_history_equals_a_replay_of_the_feed(spark, request, store):
    folder = request.getfixturevalue(store)
    docs, changes = (pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("article_docs", "doc_changes"))
    got = jobs.document_history(spark, folder)
    assert utc(got.collect()) == utc(expected_rows(docs, changes))
    last = {}
    for r in sorted(got.collect(), key=lambda r: r.version):
        last[r.doc_id] = (r.exists, r.title, r.category, r.views, r.likes, r.is_active)
    for r in jobs.apply_doc_changes(spark, folder).collect():
        assert last.get(r.doc_id, (False,) + (None,) * 5) == tuple(r)[1:7]


def made_up_feed(seed: int):
    """Documents and changes made up for the test: equal seqs, wide gaps between seqs, times that run backwards or lack."""
    rng = random.Random(seed)
    docs = [{"id": f"d{i}", "title": rng.choice([None, "old"]), "metrics": {"views": rng.choice([None, 5]), "likes": 1}}
            for i in range(4)]
    changes = []
    for change_id in range(120):
        op = rng.choice(["insert", "update", "update", "replace", "delete", "increment", "increment", "upsert"])
        body = {"title": f"t{change_id}", "metrics": {"views": rng.choice([None, change_id])}}
        if op == "update":
            body = rng.choice([{"title": None}, {"metrics": {"likes": change_id}}, {"metrics": None}, {"unknown": 1}, body])
        changes.append({
            "change_id": change_id, "seq": rng.randrange(60) * 30_000, "op": op, "doc_id": f"d{min(rng.randrange(12), 5)}",
            "changed_at": rng.choice([None] + [START + timedelta(hours=rng.randrange(200))] * 30),
            "document": None if op in ("delete", "increment") else json.dumps(body),
            "views_inc": rng.choice([None, 3]) if op == "increment" else None, "likes_inc": 2 if op == "increment" else None})
    return docs, changes + changes[:20]


@pytest.mark.parametrize("seed", range(3))
def test_made_up_feeds_and_the_collection_as_of_any_moment(spark, seed):
    docs, changes = made_up_feed(seed)
    stored = spark.createDataFrame([(d["id"], d["title"], tuple(d["metrics"].values())) for d in docs], DOCS)
    feed = spark.createDataFrame([tuple(c.values()) for c in changes], CHANGES)
    found = history.document_history(stored, edits.applied_changes(feed, stored)).persist()

    def main_fields(doc):
        return doc and (doc["title"], doc["metrics"]["views"], doc["metrics"]["likes"])

    got = [(r.doc_id, r.version, r.change_id, main_fields(r.document), r.valid_from, r.valid_to) for r in found.collect()]
    want = [(r[0], r[1], r[2], (r[5], r[7], r[8]) if r[4] else None, r[10], r[11]) for r in expected_rows(docs, changes)]
    assert utc(got) == utc(want)
    versions, _ = replay(docs, changes)
    for hours in (-1, 20, 100, 150, 300):
        moment = START + timedelta(hours=hours)
        want = {}
        for doc_id, past in versions.items():
            begun = [v for v in past if v[3] is None or v[3] <= moment]
            if begun and begun[-1][2]:
                want[doc_id] = tuple(begun[-1][2][k] for k in ("title", "views", "likes"))
        assert {r.id: main_fields(r) for r in history.documents_as_of(found, moment).collect()} == want
    found.unpersist()


def test_an_empty_feed_leaves_the_stored_versions(spark):
    stored = spark.createDataFrame([("a", "x", (1, 2))], DOCS)
    feed = spark.createDataFrame([], CHANGES)
    found = history.document_history(stored, edits.applied_changes(feed, stored)).collect()
    assert [(r.doc_id, r.version, r.valid_from, r.valid_to) for r in found] == [("a", 0, None, None)]


def test_the_latest_collection_holds_whole_documents(spark, small_dir):
    docs, changes = load_documents(spark, small_dir), read_table(spark, small_dir, "doc_changes")
    want = edits.collection_after_changes(changes, docs)
    got = jobs.documents_as_of(spark, small_dir, "2100-01-01")
    assert got.columns == docs.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
