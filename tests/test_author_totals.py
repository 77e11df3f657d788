"""Author scores kept up to date by differences, on small made-up documents."""

from __future__ import annotations

from datetime import datetime

from inkwell.operators import marts

DOCS = ("id string, author struct<name: string, firstName: string, lastName: string, email: string>, "
        "metrics struct<views: bigint, likes: bigint, shares: bigint, comments_count: bigint>, "
        "metadata struct<publishDate: timestamp, isActive: boolean, tags: array<string>>")


def doc(doc_id, author, views, tags, active=True):
    return (doc_id, (author, None, None, None if author is None else f"{author}@example.org"), (views, 3, None, 1),
            (datetime(2024, 6, 1), active, tags))


def test_scores_from_differences_equal_a_full_recomputation(spark):
    same = [doc("1", "ann", 10, ["a", "b"]), doc("2", "bob", None, None), doc("3", None, 7, ["a", None])]
    old = [doc("4", "ann", 500, ["b", "c", "c"]), doc("5", "cid", 9, ["a"]), doc("6", None, 1, ["z"]), doc("7", "dan", 2, [])]
    new = [doc("4", "bob", 700, ["c"]), doc("5", "cid", 9, ["a"], active=False), doc("6", None, 2, ["a"]), doc("8", "eve", 4, ["q"])]
    stored, removed, added, after = (spark.createDataFrame(rows, DOCS) for rows in (same + old, old, new, same + new))
    keys = marts.AUTHOR_SCORE_KEYS
    totals = marts.updated_totals(*[marts.author_totals(x) for x in (stored, removed, added)], keys)
    tags = marts.updated_totals(*[marts.author_tag_uses(x) for x in (stored, removed, added)], [*keys, "tag"])
    got = sorted(marts.scores_of_totals(totals, tags).collect(), key=repr)
    assert got == sorted(marts.author_scores(after).collect(), key=repr)
    assert {r.author_name for r in got} == {"ann", "bob", None, "eve"}
