"""Articles synchronised from events, exported as documents and grouped into stories, against plain Python versions."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from inkwell.operators.stories import story_groups
from inkwell.plans.warehouse import table
from inkwell.streaming import events as ev


@pytest.fixture(params=["small_dir", "odd_dir"])
def store(request):
    return request.getfixturevalue(request.param)


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def key(title):
    return None if title is None else title.lower().strip()


def plain_stories(articles):
    """{article: (story, size, first published)} by union-find."""
    root = {a["id"]: a["id"] for a in articles}

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x
    seen = {}
    for a in articles:
        for said in (("title", key(a["title"])), ("content", a["content"])):
            if said[1] and said[1].strip():
                one, other = sorted((find(a["id"]), find(seen.setdefault(said, a["id"]))))
                root[other] = one
    members = defaultdict(list)
    for a in articles:
        members[find(a["id"])].append(a)
    return {a["id"]: (story, len(group), min(x["publish_date"] for x in group)) for story, group in members.items() for a in group}


def test_long_chains_and_one_huge_story(spark):
    rng = random.Random(1)
    day = lambda i: datetime(2024, 1, 1) + timedelta(days=i % 300)
    chain = [(i, f" Title {i // 2} ", f"text {(i + 1) // 2}", day(i)) for i in range(60)]
    huge = [(100 + i, "AGAIN" if i % 2 else f"new {i}", "the same text", day(i)) for i in range(700)]
    odd = [(1000, "", None, day(1)), (1001, "  ", " ", day(2)), (1002, None, "", day(3)), (1003, "again", None, day(4))]
    made = [*chain, *huge, *odd]
    rng.shuffle(made)
    names = ["id", "title", "content", "publish_date"]
    got = story_groups(spark.createDataFrame(made, "id long, title string, content string, publish_date timestamp")).collect()
    want = plain_stories([dict(zip(names, r, strict=True)) for r in made])
    assert {r.article_id: (r.story_id, r.story_size, r.first_published) for r in got} == want
    assert len({v[0] for v in want.values()}) == 5


def plain_sync(articles, messages):
    """{id: (is_new, title, category, source, author, views, likes, active)} after the messages."""
    whole = lambda x: x if isinstance(x, int) and not isinstance(x, bool) else None
    said, deleted = {}, set()
    for m in messages:
        try:
            body = json.loads(m["msg_value"])
        except ValueError:
            continue
        if not isinstance(body, dict) or body.get("eventType") not in ev.EVENT_TYPES or whole(body.get("timestamp")) is None:
            continue
        p = body.get("payload") or {}
        article = whole(p.get("articleId"))
        if not article:
            continue
        if body["eventType"] == "ArticleDeleted":
            deleted.add(article)
        elif body["eventType"] == "ArticlePublished":
            place = (body["timestamp"], m["topic"], m["kafka_partition"], m["kafka_offset"])
            title = p.get("title") if isinstance(p.get("title"), str) else None
            values = (title, *(whole(p.get(k)) for k in ("categoryId", "sourceId", "authorId")),
                      whole(p.get("viewsCount")) or 0, whole(p.get("likesCount")) or 0)
            said[article] = min(said.get(article, (place, values)), (place, values), key=lambda x: x[0])
    out = {a["id"]: (False, a["title"], a["category_id"], a["source_id"], a["author_id"], a["views_count"] or 0,
                     a["likes_count"] or 0, a["is_active"] is not False and a["id"] not in deleted) for a in articles}
    return out | {i: (True, *values, i not in deleted) for i, (_, values) in said.items() if i not in out}
