"""The Merkle manifest against a plain tree built in Python."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from inkwell.llm import jobs, merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(level):
    """The root over ``level``, and each leaf's siblings, level by level."""
    proofs = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 3
            proofs[leaf].append(("".join(level[start:i]), "".join(level[i + 1:start + 3])))
            at[leaf] = i // 3
        level = [h(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def plain_manifest(rows):
    """{(group, key): (leaf, subroot, root, proof)} of rows (group, key, text)."""
    groups = {}
    for group, key, text in rows:
        groups.setdefault(group, []).append((key, h(field(group), field(key), field(text))))
    order = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: climb([leaf for _, leaf in sorted(groups[g])]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    return {(g, key): (leaf, trees[g][0], root, trees[g][1][i] + above[n])
            for n, g in enumerate(order) for i, (key, leaf) in enumerate(sorted(groups[g]))}


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_matches_a_plain_tree(spark, levels, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {"hot": 250, None: 28, "": 27, "é": 10, "z": 9, "b": 4, "a": 3, "c": 2, "only": 1}
    rows = [(g, 1000 - i, None if i == 3 else f"text {i}\n") for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "tree string, lo long, digest string").repartition(5)
    got = merkle.merkle_manifest(df, merkle.row_digest("tree", "lo", "digest"), "tree", "lo", F.col("tree"), F.col("lo"))
    found = {(r.tree, r.lo): (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got.collect()}
    assert found == plain_manifest(rows)


def test_repeated_rows_single_rows_and_none(spark):
    schema = "source string, doc_id long"
    of = lambda rows: merkle.merkle_manifest(spark.createDataFrame(rows, schema), merkle.row_digest("source", "doc_id"),
                                             "source", "doc_id", F.col("doc_id")).collect()
    assert of([]) == []
    one = of([(None, None)])
    assert [(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in one] == [(None, h("--"), h("--"), h("--"), [])]
    twice = of([("a", 1), ("a", 1), ("a", None)])
    assert len(twice) == 3 and {r.root for r in twice} == {h(h("1:a-"), h("1:a1:1"), h("1:a1:1"))}


def test_stored_documents_fail_only_where_line_breaks_were_lost(spark, small_dir):
    docs = {r.doc_id: r for r in jobs.read(spark, small_dir, "documents").collect()}
    got = jobs.dataset_manifest(spark, small_dir).collect()
    assert len(got) == len(docs) and len({r.root for r in got}) == 1
    for r in got:
        harmed = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (docs[r.doc_id].text or "")
        assert r.verified == (not harmed) == (r.folded_root == r.root)
    assert 0 < sum(r.verified for r in got) < len(got)
