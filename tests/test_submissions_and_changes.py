"""Submission ingest, validation, unique inserts, upserts and the change feed,
checked against straightforward one-row-at-a-time Python versions."""

from __future__ import annotations

import json
import math

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from inkwell.functions.docs import CATEGORIES
from inkwell.operators import edits
from inkwell.plans import edits as jobs
from inkwell.plans.warehouse import table


def _rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _load(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def brute_reason(body):
    v = _load(body)
    if not isinstance(v, dict):
        return "malformed"
    if not isinstance(v.get("title"), str):
        return "title"
    if not (isinstance(v.get("category"), str) and v["category"] in CATEGORIES):
        return "category"
    if not isinstance(v.get("metrics"), dict):
        return "metrics"
    views = v["metrics"].get("views")
    if not (_is_num(views) and views >= 0):
        return "views"
    if "metadata.tags" in v and not (isinstance(v["metadata.tags"], list)
                                     and all(isinstance(t, str) for t in v["metadata.tags"])):
        return "tags"
    return None


def brute_key(title):
    return None if title is None else title.lower().strip()


@pytest.fixture(params=["mid_dir", "odd_dir"])
def store(request):
    return request.getfixturevalue(request.param)


def test_validate_articles_matches_brute_force(spark, store):
    subs = _rows(store, "article_submissions")
    want = {r["submission_id"]: brute_reason(r["body"]) for r in subs}
    got = {r.submission_id: r.reason for r in jobs.validate_articles(spark, store).collect()}
    assert got == want
    assert any(v is None for v in want.values()) and any(v is not None for v in want.values())


def test_ingest_documents_matches_brute_force(spark, store):
    subs = _rows(store, "article_submissions")
    got = {r.submission_id: r for r in jobs.ingest_documents(spark, store).collect()}
    objects = [r for r in subs if isinstance(_load(r["body"]), dict)]
    assert set(got) == {r["submission_id"] for r in objects}
    for r in objects:
        v = _load(r["body"])
        g = got[r["submission_id"]]
        assert g.title == (v.get("title") if isinstance(v.get("title"), str) else None)
        assert g.category == (v.get("category") if isinstance(v.get("category"), str) else None)
        metrics = v.get("metrics") if isinstance(v.get("metrics"), dict) else {}
        views = metrics.get("views")
        assert g.views == (math.trunc(views) if _is_num(views) else None)
        meta = v.get("metadata") if isinstance(v.get("metadata"), dict) else {}
        tags = meta.get("tags") if isinstance(meta.get("tags"), list) else (
            v.get("tags") if isinstance(v.get("tags"), list) else None)
        assert g.tags == (None if tags is None else [t for t in tags if isinstance(t, str)])
        extra = set(v) - {"title", "content", "category", "metrics", "metadata", "author", "tags", "publishDate"}
        assert g.has_extra == bool(extra)


def test_insert_unique_articles_matches_brute_force(spark, store):
    subs = {r["submission_id"]: r for r in _rows(store, "article_submissions")}
    stored = {brute_key(r["title"]) for r in _rows(store, "article_docs") if r["title"] is not None}
    cands = [s for s in subs.values() if brute_reason(s["body"]) is None]
    want, seen = {}, set()
    for s in sorted(cands, key=lambda s: (s["received_at"], s["submission_id"])):
        key = brute_key(_load(s["body"])["title"])
        if key in stored:
            want[s["submission_id"]] = "stored_duplicate"
        elif key in seen:
            want[s["submission_id"]] = "batch_duplicate"
        else:
            seen.add(key)
            want[s["submission_id"]] = "inserted"
    got = {r.submission_id: r.outcome for r in jobs.insert_unique_articles(spark, store).collect()}
    assert got == want


def test_upsert_submissions_matches_brute_force(spark, store):
    subs = _rows(store, "article_submissions")
    stored = {}
    for r in _rows(store, "article_docs"):
        if r["title"] is not None:
            stored[brute_key(r["title"])] = stored.get(brute_key(r["title"]), 0) + 1
    latest = {}
    for s in subs:
        if brute_reason(s["body"]) is None:
            key = brute_key(_load(s["body"])["title"])
            if key not in latest or (s["received_at"], s["submission_id"]) > latest[key]:
                latest[key] = (s["received_at"], s["submission_id"])
    want = {k: (v[1], "updated" if k in stored else "inserted", stored.get(k, 0)) for k, v in latest.items()}
    got = {r.title_key: (r.submission_id, r.outcome, r.matched)
           for r in jobs.upsert_submissions(spark, store).collect()}
    assert got == want


def brute_changes(changes, docs):
    """Apply the feed one change at a time, in seq order per document."""
    state = {}
    for d in docs:
        m = d["metrics"] or {}
        md = d["metadata"] or {}
        state[d["id"]] = {"title": d["title"], "category": d["category"], "views": m.get("views"),
                          "likes": m.get("likes"), "is_active": md.get("isActive")}
    applied = {}
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        doc_id, op = c["doc_id"], c["op"]
        applied.setdefault(doc_id, 0)
        present = doc_id in state
        body = _load(c["document"]) if c["document"] else None

        def fresh(b):
            b = b or {}
            m = b.get("metrics") or {}
            md = b.get("metadata") or {}
            return {"title": b.get("title"), "category": b.get("category"), "views": m.get("views"),
                    "likes": m.get("likes"), "is_active": md.get("isActive")}

        took = False
        if op == "insert" and not present:
            state[doc_id], took = fresh(body), True
        elif op == "upsert":
            state[doc_id], took = fresh(body), True
        elif op == "replace" and present:
            state[doc_id], took = fresh(body), True
        elif op == "delete" and present:
            del state[doc_id]
            took = True
        elif op == "update" and present:
            s = state[doc_id]
            b = body or {}
            for k in ("title", "category"):
                if k in b:
                    s[k] = b[k]
            if isinstance(b.get("metrics"), dict):
                for k in ("views", "likes"):
                    if k in b["metrics"]:
                        s[k] = b["metrics"][k]
            if isinstance(b.get("metadata"), dict) and "isActive" in b["metadata"]:
                s["is_active"] = b["metadata"]["isActive"]
            took = True
        elif op == "increment" and present:
            s = state[doc_id]
            s["views"] = (s["views"] or 0) + (c["views_inc"] or 0)
            s["likes"] = (s["likes"] or 0) + (c["likes_inc"] or 0)
            took = True
        if took:
            applied[doc_id] += 1
    out = {}
    for doc_id, n in applied.items():
        s = state.get(doc_id)
        out[doc_id] = (s is not None, *(tuple(s.values()) if s else (None,) * 5), n)
    return out


def test_apply_doc_changes_matches_sequential_application(spark, store):
    want = brute_changes(_rows(store, "doc_changes"), _rows(store, "article_docs"))
    got = {r.doc_id: (r.exists, r.title, r.category, r.views, r.likes, r.is_active, r.applied)
           for r in jobs.apply_doc_changes(spark, store).collect()}
    assert got == want


def test_refreshed_scores_equal_full_recomputation_for_touched_authors(spark, store):
    from pyspark.sql import functions as F

    from inkwell.functions import docs as d
    from inkwell.operators import edits, marts
    from inkwell.sources.tables import load_documents, read_table

    docs = load_documents(spark, store)
    changes = read_table(spark, store, "doc_changes")
    after = edits.collection_after_changes(changes, docs)
    touched_ids = {r.doc_id for r in changes.select("doc_id").distinct().collect()}
    authors = set()
    for frame in (docs, after):
        for r in frame.where(F.col("id").isin(*touched_ids)).select(
                F.col("author.email").alias("e"), d.author_name().alias("n")).collect():
            authors.add((r.e, r.n))
    full = {(r.author_email, r.author_name): r for r in marts.author_scores(after).collect()}
    want = {k: tuple(v) for k, v in full.items() if k in authors}
    got = {(r.author_email, r.author_name): tuple(r)
           for r in jobs.refresh_author_scores_on_change(spark, store).collect()}
    assert got == want


def test_publish_articles_adds_up(spark, mid_dir):
    outcomes = jobs.insert_unique_articles(spark, mid_dir)
    inserted = outcomes.where("outcome = 'inserted'").count()
    report = jobs.publish_articles(spark, mid_dir).collect()
    assert sum(r.new_articles for r in report) == inserted
    assert all(r.total_articles >= r.new_articles and r.total_views >= r.new_views for r in report)


def test_ingest_author_and_date(spark, store):
    from datetime import datetime, timezone

    subs = {r["submission_id"]: _load(r["body"]) for r in _rows(store, "article_submissions")}
    for r in jobs.ingest_documents(spark, store).collect():
        v = subs[r.submission_id]
        a = v.get("author")
        if isinstance(a, str):
            want = a
        elif isinstance(a, dict) and isinstance(a.get("name"), str):
            want = a["name"]
        elif isinstance(a, dict) and isinstance(a.get("firstName"), str) and isinstance(a.get("lastName"), str):
            want = a["firstName"] + " " + a["lastName"]
        else:
            want = None
        assert r.author_name == want
        meta = v.get("metadata") if isinstance(v.get("metadata"), dict) else {}
        text = meta.get("publishDate") if meta.get("publishDate") is not None else v.get("publishDate")
        if isinstance(text, str):
            try:
                parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
                parsed = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
            except ValueError:
                parsed = None
        else:
            parsed = None
        got = r.publish_date.replace(tzinfo=timezone.utc) if r.publish_date else None
        assert got == parsed, (r.submission_id, text)


def test_inserted_documents_keep_their_content(spark, mid_dir):
    subs, docs = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("article_submissions", "article_docs"))
    accepted = edits.accepted_submissions(subs)
    made = edits.new_documents(accepted, docs).where("content is not null").count()
    assert made == accepted.where("content is not null").count() > 0


def test_second_run_of_the_change_feed_changes_nothing(spark, store):
    first = jobs.apply_doc_changes(spark, store)
    versions = [table(spark, store, t).current_version() for t in ("article_docs_changes", "doc_changes_log")]
    assert sorted(jobs.apply_doc_changes(spark, store).collect()) == sorted(first.collect())
    assert [table(spark, store, t).current_version() for t in ("article_docs_changes", "doc_changes_log")] == versions
    counts = table(spark, store, "doc_changes_counts").read().collect()
    distinct = {c["change_id"] for c in _rows(store, "doc_changes")}
    assert sum(r.applied + r.ignored for r in counts) == len(distinct)
    assert sum(r.applied for r in counts) == sum(r.applied for r in first.collect())


@pytest.mark.parametrize("late_half", ["higher", "lower"])
def test_changes_take_their_place_in_whatever_order_they_land(spark, mid_dir, tmp_path, late_half):
    docs, changes = (pq.read_table(f"{mid_dir}/{t}.parquet") for t in ("article_docs", "doc_changes"))
    middle = sorted(changes["seq"].to_pylist())[len(changes) // 2]
    pq.write_table(docs, tmp_path / "article_docs.parquet")
    first = pc.field("seq") <= middle if late_half == "higher" else pc.field("seq") > middle
    pq.write_table(changes.filter(first), tmp_path / "doc_changes.parquet")
    jobs.apply_doc_changes(spark, str(tmp_path))
    pq.write_table(changes, tmp_path / "doc_changes.parquet")
    spark.catalog.clearCache()
    got = {r.doc_id: tuple(r)[1:] for r in jobs.apply_doc_changes(spark, str(tmp_path)).collect()}
    assert got == brute_changes(changes.to_pylist(), docs.to_pylist())


def test_delete_reports_how_many_went(spark, store):
    kept = jobs.delete_where(spark, store).count()
    counts = table(spark, store, "delete_where_counts").read().first()
    assert (counts.kept, counts.deleted) == (kept, len(_rows(store, "article_docs")) - kept)


def test_replace_documents_matches_brute_force(spark, store):
    docs = _rows(store, "article_docs")
    latest, target = {}, {}
    for s in _rows(store, "article_submissions"):
        if brute_reason(s["body"]) is None:
            key = brute_key(_load(s["body"])["title"])
            latest[key] = max(latest.get(key, (s["received_at"], -1, "")), (s["received_at"], s["submission_id"], s["body"]))
    for r in docs:
        if r["title"] is not None:
            target[brute_key(r["title"])] = min(target.get(brute_key(r["title"]), r["id"]), r["id"])
    new = {target[k]: _load(body) for k, (_, _, body) in latest.items() if k in target}
    got = {r.id: r for r in jobs.replace_documents(spark, store).collect()}
    assert set(got) == {r["id"] for r in docs} and new
    for r in docs:
        g, body = got[r["id"]], new.get(r["id"])
        assert g.replaced == (body is not None)
        if body is None:
            want = (r["title"], r["content"], r["url"], (r["metrics"] or {}).get("views"), (r["metrics"] or {}).get("shares"))
        else:
            content = body.get("content")
            want = (body["title"], content if isinstance(content, str) else None, None, math.trunc(body["metrics"]["views"]), None)
        assert (g.title, g.content, g.url, g.views, g.shares) == want
