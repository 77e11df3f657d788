"""Scripts of document edits against a plain Python version that edits one document at a time."""

import copy

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inkwell.operators.document_edits import Edit, add, append, edit_documents, matched_counts, put
from inkwell.plans import edits
from inkwell.plans.warehouse import table


@pytest.fixture(params=["small_dir", "odd_dir"])
def store(request):
    return request.getfixturevalue(request.param)


def tidied(doc):
    """(is_archived, views, likes, topics, refused comments) after the regular script, and which edits applied."""
    doc = copy.deepcopy(doc)
    of = lambda part, name: (doc[part] or {}).get(name)
    hits = [of("metadata", "isActive") is False]
    if hits[0]:
        doc["status"] = (doc["status"] or {}) | {"is_archived": True}
    hits.append("breaking" in (of("metadata", "tags") or []) and of("status", "is_archived") is not True)
    if hits[1]:
        doc["metrics"] |= {"views": (of("metrics", "views") or 0) + 50, "likes": (of("metrics", "likes") or 0) + 10}
    hits.append(of("source", "country") in ("UK", "US") and (of("metrics", "views") or 0) >= 10_000)
    topics = of("metadata", "topics")
    if hits[2] and "most-read" not in (topics or []):
        topics = [*(topics or []), "most-read"]
    comments = [c for c in doc["comments"] or [] if c is not None]
    hits.append(any(c["is_approved"] is None for c in comments))
    return (of("status", "is_archived"), of("metrics", "views"), of("metrics", "likes"), topics,
            sum(not c["is_approved"] for c in comments)), hits


def test_regular_script(spark, store):
    want = {d["id"]: tidied(d) for d in pq.read_table(f"{store}/article_docs.parquet").to_pylist()}
    got = edits.edit_documents(spark, store).collect()
    assert {r.id: tuple(r)[1:] for r in got} == {i: values for i, (values, _) in want.items()}
    counts = {r.edit: r.matched for r in table(spark, store, "edit_documents_counts").read().collect()}
    documents = [hits for r in got for hits in [want[r.id][1]]]
    assert counts == {i: sum(bool(h[i]) for h in documents) for i in range(4)} and min(counts.values()) >= 0


def test_other_scripts(spark):
    docs = spark.createDataFrame(
        [(1, None, [(1, [("a", None), None])]), (2, ((None, ["x"]),), None), (3, ((5, None),), [None, (2, None), (3, [("b", 4)])])],
        "id int, deep struct<inner: struct<n: int, names: array<string>>>, parts array<struct<no: int, tags: array<struct<name: string, uses: int>>>>")
    script = [
        Edit(F.col("id") <= 2, {"deep.inner.n": add(2), "deep.inner.names": append("y", unless_there=True)}),
        Edit(F.col("deep.inner.n") > 4, {"deep.inner.n": put(F.col("id") * 10), "deep.inner.names": append("z")}),
        Edit(F.lit(None).cast("boolean"), {"id": put(0)}),
        Edit(F.lit(True), {"parts[].tags[].uses": add(1)}),
    ]
    edited = edit_documents(docs, script)
    got = {r.id: (r.deep.inner.n, r.deep.inner.names, r.parts) for r in edited.collect()}
    assert got == {1: (2, ["y"], [(1, [("a", 1), None])]), 2: (2, ["x", "y"], None),
                   3: (30, ["z"], [None, (2, None), (3, [("b", 5)])])}
    assert [r.matched for r in matched_counts(edited, 4).orderBy("edit").collect()] == [2, 1, 0, 3]
