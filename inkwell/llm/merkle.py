"""A Merkle manifest of a dataset: one root digest that vouches for every row, and a proof for each row.

The rows of a group are the leaves of a tree, and the groups' roots are the
leaves of one more tree. Every node is labelled with the interval of leaf ranks
that it covers. Intervals are nested: an ancestor's contains those of all nodes
below it, and a node's siblings cover what its parent's interval has beside its
own.

Levels are taken in buckets of LEVELS. Nodes meet in blocks: those of one bucket
within the interval of one node on the bucket's top level. Going up, a block gets
the digests of its upper levels. Going down, blocks are joined to the node above
that contains them, and every node adds its siblings to the proof of its parent.
So a tree takes one shuffle a bucket each way, whatever its size, and a large
group is spread over many blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.session import shared_dir

FANOUT = 3
LEVELS = 6

_NODE = "tree string, level int, lo long, hi long, size long, digest string"
_PROOF = "array<struct<before:string,after:string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to with a proof's siblings."""
    return F.aggregate(proof, leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def _height(size: int) -> int:
    """How many levels above its leaves a tree has."""
    levels = 0
    while FANOUT ** levels < size:
        levels += 1
    return levels


def _height_column(size: str) -> Column:
    powers = F.array(*[F.lit(FANOUT ** i) for i in range(40)])
    return F.size(F.filter(powers, lambda p: p < F.col(size)))


def rank_leaves(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """All columns with lo, hi (the leaf's interval in its tree) and size (the tree's leaves), by ``tree`` and ``order``.

    Sorted ranges are numbered where they lie, and only their sizes meet in one
    place. The checkpoint fixes the ranges, which another sort might cut elsewhere.
    """
    shared_dir(leaves.sparkSession)
    placed = leaves.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    sizes = sorted((r.part, r.n) for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    offsets = leaves.sparkSession.createDataFrame(starts, "part long, before long")
    ranked = placed.join(F.broadcast(offsets), part == F.col("part")).withColumn(
        "rank", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)))
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("start"), F.count("*").alias("size"))
    return ranked.join(trees, "tree").select(
        *leaves.columns, (F.col("rank") - F.col("start")).alias("lo"), (F.col("rank") - F.col("start") + 1).alias("hi"), "size")


def _grow(level: int) -> Callable[[pa.Table], pa.Table]:
    """A function from the nodes of a block on ``level`` to those of the levels above, up to the block's top."""
    def run(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("lo")
        tree, size = nodes.column("tree")[0].as_py(), nodes.column("size")[0].as_py()
        below = list(zip(nodes.column("lo").to_pylist(), nodes.column("hi").to_pylist(), nodes.column("digest").to_pylist(), strict=True))
        grown = []
        for height in range(level + 1, min(level + LEVELS, _height(size)) + 1):
            runs = [below[i:i + FANOUT] for i in range(0, len(below), FANOUT)]
            below = [(run[0][0], run[-1][1], digest("".join(d for _, _, d in run))) for run in runs]
            grown += [(tree, height, lo, hi, size, d) for lo, hi, d in below]
        names = [c.split()[0] for c in _NODE.split(", ")]
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*grown, strict=True) if grown else [[]] * len(names)
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})
    return run


def _block(level: int) -> Column:
    """The block of a node in the bucket that starts at ``level``: the interval on the bucket's top level that contains it."""
    return F.expr(f"lo div {FANOUT ** (level + LEVELS)}L").alias("block")


def grow_trees(leaves: DataFrame) -> DataFrame:
    """All nodes above ``leaves`` (tree, lo, hi, size, digest): tree, level, lo, hi, size, digest."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    below = leaves.select("tree", F.lit(0).alias("level"), "lo", "hi", "size", "digest")
    buckets = []
    for level in range(0, _height(largest), LEVELS):
        rows = below.where(_height_column("size") > level).withColumn("block", _block(level))
        buckets.append(rows.groupBy("tree", "block").applyInArrow(_grow(level), _NODE).checkpoint())
        below = buckets[-1].where(F.col("level") == level + LEVELS)
    return reduce(DataFrame.union, buckets) if buckets else below.where("false")


def _descend(level: int, columns: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function from nodes on ``level`` and the block above them to the nodes' proofs."""
    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        if not len(nodes):
            return nodes.select(columns).append_column("proof", pa.array([], pa.list_(pa.struct(
                [("before", pa.string()), ("after", pa.string())]))))
        known: dict[int, dict[int, str]] = {level: dict(zip(
            nodes.column("lo").to_pylist(), nodes.column("digest").to_pylist(), strict=True))}
        proofs: dict[int, list[tuple[str, str]]] = {}
        top = level
        for height, lo, text, proof in zip(*[above.column(c).to_pylist() for c in ("level", "lo", "digest", "proof")], strict=True):
            if proof is None:
                known.setdefault(height, {})[lo] = text
            else:
                top, proofs = height, {lo: [(s["before"], s["after"]) for s in proof]}
        for height in range(top - 1, level - 1, -1):
            width, at, below = FANOUT ** height, known[height], {}
            for lo in at:
                parent = lo - lo % (FANOUT * width)
                run = [x for x in range(parent, parent + FANOUT * width, width) if x in at]
                siblings = "".join(at[x] for x in run if x < lo), "".join(at[x] for x in run if x > lo)
                below[lo] = [siblings, *proofs[parent]]
            proofs = below
        found = [proofs[lo] for lo in nodes.column("lo").to_pylist()]
        ends = [0]
        for proof in found:
            ends.append(ends[-1] + len(proof))
        steps = [s for proof in found for s in proof]
        pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
        return nodes.select(columns).append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))
    return run


def prove(leaves: DataFrame, nodes: DataFrame, roots: DataFrame, *keep: str) -> DataFrame:
    """(tree, keep, digest, proof): the siblings that lead from each leaf through its tree's root upwards.

    ``nodes`` are those of ``grow_trees``. ``roots`` has a row for each tree with
    the proof of its root (tree, proof).
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    bottom = leaves.select("tree", F.lit(0).alias("level"), "lo", "digest", *keep)
    sizes = leaves.where("lo = 0").select("tree", "size")
    # A root is on the level of its tree's height and covers everything.
    known = roots.join(sizes, "tree").select("tree", _height_column("size").alias("level"), F.lit(0).cast("long").alias("lo"), "proof")
    for level in range((max(1, _height(largest)) - 1) // LEVELS * LEVELS, -1, -LEVELS):
        here = bottom if level == 0 else nodes.where(F.col("level") == level)
        columns = ["tree", "level", "lo", *([*keep, "digest"] if level == 0 else [])]
        inner = nodes.where((F.col("level") > level) & (F.col("level") < level + LEVELS)).select(
            "tree", "level", "lo", "digest", F.lit(None).cast(_PROOF).alias("proof"))
        tops = known.where((F.col("level") <= level + LEVELS) & ((F.col("level") > level) | (F.lit(level) == 0))).select(
            "tree", "level", "lo", F.lit(None).cast("string").alias("digest"), "proof")
        # Both sides can come from the same nodes; new names tell their columns apart.
        above = inner.union(tops).withColumn("block", _block(level)).toDF("tree", "level", "lo", "digest", "proof", "block")
        # Roots on this very level have their proofs already.
        below = here if level == 0 else here.where(_height_column("size") > level)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in below.select(*columns).schema)
        found = below.withColumn("block", _block(level)).groupBy("tree", "block").cogroup(
            above.groupBy("tree", "block")).applyInArrow(_descend(level, columns), f"{schema}, proof {_PROOF}")
        known = known.union(found.select("tree", "level", "lo", "proof")).checkpoint() if level else found
    return known.select("tree", *keep, "digest", "proof")


def tree_roots(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """(tree, digest): the root of every tree; a lone leaf is one itself."""
    tops = nodes.where(F.col("level") == _height_column("size"))
    return leaves.where("size = 1").select("tree", "digest").union(tops.select("tree", "digest"))


def merkle_manifest(rows: DataFrame, leaf: Column, group_col: str, order_col: str, *keep: Column) -> DataFrame:
    """(keep, leaf, subroot, root, proof): the manifest of ``rows``, a row for each of them.

    ``leaf`` is a row's digest (see ``row_digest``). A group's leaves are ordered
    by ``order_col`` and then by digest; every three neighbours, or what is left
    of them, become a node with the digest of theirs, until one node is left: the
    group's ``subroot``. The subroots, in the order of ``group_col``, lead to the
    ``root`` in the same way. Nulls come first and are a group of their own.
    ``proof`` lists the siblings on a leaf's way to the root (see ``folded``).

    Every row counts, repeated ones too. The columns in ``keep`` can have any
    names but those returned. No rows give an empty manifest.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rank_leaves(rows.select(name.alias("tree"), F.struct(F.col(order_col).alias("by"), *keep).alias("row"),
                                     leaf.alias("digest")), [F.col("row.by").asc_nulls_first(), F.col("digest")]).checkpoint()
    nodes = grow_trees(leaves)
    groups = rank_leaves(tree_roots(leaves, nodes).select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), [F.col("group")]).checkpoint()
    above = grow_trees(groups)
    root = tree_roots(groups, above).first()
    start = rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(_PROOF).alias("proof"))
    tops = prove(groups, above, start, "group").select(F.col("group").alias("tree"), "proof")
    proven = prove(leaves, nodes, tops, "row", "size")
    columns = [F.col("row")[f.name].alias(f.name) for f in leaves.schema["row"].dataType.fields[1:]]
    return proven.select(*columns, F.col("digest").alias("leaf"),
                         folded(F.col("digest"), F.slice("proof", F.lit(1), _height_column("size"))).alias("subroot"),
                         F.lit(root and root.digest).alias("root"), "proof")
