"""Near-duplicate documents by SimHash fingerprints and a covering code of anchors.

A fingerprint has 64 bits; two documents are linked when theirs differ in few
bits. To find such pairs without comparing everything with everything, the
fingerprint is read as nine 7-bit words and a spare bit, in three segments of
three words. Each segment is covered by a code: the anchors are the triples of
Hamming(7,4) code words, so every segment value lies within three bits of its
own anchor (one bit in each word). Of three segments, one differs by at most a
third of the allowed bits. If that is ``t`` bits, then the other fingerprint
lies within the covering radius plus ``t`` of that same anchor. So every
fingerprint is sent to all anchors that ``t`` flipped bits can lead to, and
those that share an anchor are compared, on all 64 bits.

There are 3 x 4096 anchors whatever the input. Anchors with many fingerprints
are cut into blocks that are compared pair by pair in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.textbytes import map_text
from inkwell.operators.components import connected_components
from inkwell.session import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Most fingerprints of one anchor that a task holds on either side of a comparison.
BLOCK = 8192

_SEGMENTS = 3
_WORDS = 3  # 7-bit words in a segment


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased and words are split at ASCII white space. Fewer words
    than a shingle make one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64, count=n)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) for every row; ``fp`` is the fingerprint as a signed 64-bit integer."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fp"])

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(map_text("text", step), "id long, fp long")


def _hamming_decode() -> np.ndarray:
    """For each 7-bit word, its nearest code word: the positions (1-7) of its set bits XOR to the bit in error."""
    words = np.arange(128)
    error = np.zeros(128, dtype=np.int64)
    for bit in range(7):
        error ^= np.where(words >> bit & 1, bit + 1, 0)
    return np.where(error > 0, words ^ (1 << np.maximum(error - 1, 0)), words)


_DECODE = _hamming_decode()


def anchors(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors that each fingerprint visits: (row, anchor, own), ``own`` where it is the nearest one."""
    row = np.arange(len(values))
    parts = []
    for segment in range(_SEGMENTS):
        value = (values >> np.uint64(21 * segment)).astype(np.int64) & ((1 << 21) - 1)
        reached = []
        for flips in range(max_bits // _SEGMENTS + 1):
            for bits in combinations(range(21), flips):
                moved = value ^ sum(1 << b for b in bits)
                anchor = np.full(len(values), segment)
                for word in range(_WORDS):
                    anchor = anchor << 7 | _DECODE[moved >> 7 * word & 127]
                reached.append(anchor)
        own, others = reached[0], np.stack(reached)
        visit = np.unique((row << 23 | others)[others != own])
        parts += [(row, own, np.ones(len(row), bool)), (visit >> 23, visit & ((1 << 23) - 1), np.zeros(len(visit), bool))]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _visits(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            fp, node = (part.column(c).to_numpy(zero_copy_only=False) for c in ("fp", "node"))
            row, anchor, own = anchors(fp.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.astype(np.int32)), pa.array(fp[row]), pa.array(node[row]), pa.array(own)],
                ["anchor", "fp", "node", "own"])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as links (a, b): from each node to the smallest one it is joined to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while np.any(root[x] != root[y]):
        rx, ry = root[x], root[y]
        least = np.minimum(rx, ry)
        np.minimum.at(root, rx, least)
        np.minimum.at(root, ry, least)
        while np.any(root != root[root]):
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _compare(left: dict[str, np.ndarray], right: dict[str, np.ndarray],
             max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of ``left`` that are at their own anchor and those of ``right``."""
    a = b = np.zeros(0, np.int64)
    fp, node = left["fp"][left["own"]].view(np.uint64), left["node"][left["own"]]
    step = max(1, (1 << 20) // max(1, len(right["fp"])))
    for i in range(0, len(fp), step):
        near = np.bitwise_count(fp[i:i + step, None] ^ right["fp"].view(np.uint64)) <= max_bits
        r, c = np.nonzero(near)
        a, b = np.concatenate([a, node[i + r]]), np.concatenate([b, right["node"][c]])
        a, b = a[a != b], b[a != b]
        if len(a) > 4 * BLOCK:
            a, b = _forest(a, b)
    return _forest(a, b)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in ``max_bits`` bits or fewer.

    ``prints`` has distinct fingerprints (fp, node). Of the links that one
    comparison finds, only as many are kept as join the same nodes.
    """
    visits = prints.mapInArrow(lambda it: _visits(it, max_bits), "anchor int, fp long, node long, own boolean")
    # One row for each of the code's 3 x 4096 anchors at most.
    sizes = visits.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    cells = visits.join(F.broadcast(sizes), "anchor").withColumn(
        "block", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "anchor", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "fp", "node", "own")

    def compare(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        rows = {c: cell.column(c).to_numpy() for c in ("block", "fp", "node", "own")}
        i, j = key[1].as_py(), key[2].as_py()
        first, second = ({c: v[rows["block"] == k] for c, v in rows.items()} for k in (i, j))
        found = [_compare(first, second, max_bits)] + ([_compare(second, first, max_bits)] if i != j else [])
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"a": a, "b": b})

    return cells.groupBy("anchor", "i", "j").applyInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    or fewer; component_id is the smallest id reachable over any number of
    links. Null and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows stay and share a component; a row without an id gets
    the component of its fingerprint (null if no row with that one has an
    id). Other columns are not returned. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    # Equal fingerprints are one node, named by its smallest document.
    distinct = prints.groupBy("fp").agg(F.min("id").alias("node")).where("node is not null")
    groups = connected_components(near_links(distinct, max_bits))
    named = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the document with the smallest id stays, once.

    Documents are told apart by id and text, so unrelated texts with the same id
    all stay. Rows without an id can't be told apart and stay too. Columns don't
    change.
    """
    shared_dir(docs.sparkSession)
    known = docs.where(F.col(id_col).isNotNull()).withColumn("_digest", F.xxhash64(F.col(text_col).cast("string")))
    prints = fingerprints(known, "_digest", text_col, shingle_words).distinct().checkpoint()
    smallest = known.groupBy(F.col("_digest").alias("id")).agg(F.min(id_col).alias("doc"))
    # Equal fingerprints are one node, named by the fingerprint; (document, digest) tells which text stays.
    nodes = prints.join(smallest, "id").groupBy(F.col("fp").alias("node")).agg(F.min(F.struct("doc", "id")).alias("first"))
    groups = connected_components(near_links(prints.select("fp", F.col("fp").alias("node")).distinct(), max_bits))
    first = nodes.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    first = first.select(F.col("first.doc").alias(id_col), F.col("first.id").alias("_digest"))
    place = F.row_number().over(Window.partitionBy(id_col, "_digest").orderBy(id_col))
    chosen = known.join(first, [id_col, "_digest"], "left_semi").select(*docs.columns, place.alias("_place")).where("_place = 1")
    return chosen.select(*docs.columns).union(docs.where(F.col(id_col).isNull()))
