"""Search index, searches and duplicate detection against plain Python versions."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from inkwell.functions.text import STOP_WORDS
from inkwell.plans import documents as jobs


def _tokens(text):
    if text is None:
        return []
    return [t for t in regex.findall(r"[\p{L}\p{N}]+", text.lower()) if t not in STOP_WORDS]


def brute_postings(docs):
    post = defaultdict(int)
    for d in docs:
        for field, w in (("title", 10), ("content", 5), ("excerpt", 3)):
            for t in _tokens(d[field]):
                post[(t, d["id"])] += w
        for tag in ((d["metadata"] or {}).get("tags") or []):
            for t in _tokens(tag):
                post[(t, d["id"])] += 2
    return dict(post)


@pytest.fixture(params=["mid_dir", "odd_dir"])
def store(request):
    return request.getfixturevalue(request.param)


def _docs(data_dir):
    return pq.read_table(f"{data_dir}/article_docs.parquet").to_pylist()


def test_postings_and_searches_match_brute_force(spark, store):
    docs = _docs(store)
    post = brute_postings(docs)
    got = {(r.term, r.id): r.weight for r in jobs.build_postings(spark, store).collect()}
    assert got == post
    terms = ["rair", "kistgrio"]
    score = Counter()
    for (t, i), w in post.items():
        if t in terms:
            score[i] += w
    best = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:20]
    ranked = [(r.rank, r.id, r.score) for r in jobs.text_search(spark, store).orderBy("rank").collect()]
    assert ranked == [(n + 1, i, s) for n, (i, s) in enumerate(best)]
    negated = {i for (t, i) in post if t == "tust"}
    excl = {r.id: r.score for r in jobs.search_excluding(spark, store).collect()}
    assert excl == {i: s for i, s in score.items() if i not in negated}
    phrase = {r.id for r in jobs.phrase_search(spark, store).collect()}
    assert phrase == {d["id"] for d in docs if any(
        f is not None and "rair and" in f.lower() for f in (d["title"], d["content"]))}


def _title_hash(title):
    return None if title is None else hashlib.sha256(title.lower().strip().encode()).hexdigest()


def test_duplicates_match_brute_force(spark, store):
    docs = _docs(store)
    groups = defaultdict(list)
    for d in docs:
        h = _title_hash(d["title"])
        if h is not None:
            groups[h].append(d["id"])
    want = {h: sorted(ids) for h, ids in groups.items() if len(ids) > 1}
    got = {r.title_hash: list(r.ids) for r in jobs.duplicate_groups(spark, store).collect()}
    assert got == want
    kept = {r.id for r in jobs.deduplicate(spark, store).collect()}
    assert kept == {min(ids) for ids in groups.values()} | {d["id"] for d in docs if d["title"] is None}
    rate = jobs.duplication_rate(spark, store).first()
    assert (rate.total, rate.distinct_hashes) == (sum(map(len, groups.values())), len(groups))


def test_tag_page_and_category_searches_match_brute_force(spark, store):
    from decimal import ROUND_HALF_EVEN, Decimal

    docs = {d["id"]: d for d in _docs(store)}
    post = brute_postings(docs.values())
    score = Counter()
    for (t, i), w in post.items():
        if t in ("rair", "kistgrio"):
            score[i] += w
    in_tags = {i: s for i, s in score.items()
               if set((docs[i]["metadata"] or {}).get("tags") or []) & {"ai", "climate"}}
    assert {r.id: r.score for r in jobs.search_in_tags(spark, store).collect()} == in_tags

    def views(i):
        return (docs[i]["metrics"] or {}).get("views")

    active = [i for i in score if (docs[i]["metadata"] or {}).get("isActive") is True]
    ordered = sorted(active, key=lambda i: (views(i) is None, -(views(i) or 0), i))
    page = [(r.position, r.id, r.total, r.pages, r.snippet) for r in jobs.search_page(spark, store)
            .orderBy("position").collect()]
    want = [(n + 1, i, len(active), -(-len(active) // 10), None if docs[i]["content"] is None
             else docs[i]["content"][:200]) for n, i in enumerate(ordered[:10])]
    assert page == want

    by_cat = defaultdict(list)
    for i, s in score.items():
        by_cat[docs[i]["category"]].append((s, i))
    got = {r.category: (r.hits, r.avg_score, list(r.top_titles)) for r in jobs.search_by_category(spark, store)
           .collect()}
    for cat, hits in by_cat.items():
        mean = (Decimal(sum(s for s, _ in hits)) / len(hits)).quantize(Decimal("0.001"), ROUND_HALF_EVEN)
        top = [docs[i]["title"] for s, i in sorted(hits, key=lambda x: (-x[0], x[1]))[:3]]
        assert got[cat] == (len(hits), float(mean), top)
    assert set(got) == set(by_cat)
