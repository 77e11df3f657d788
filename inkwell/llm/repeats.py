"""Remove passages that occur more than once in a corpus, by parsing it relative to an index of itself.

This is a relative Lempel-Ziv parse made to be shuffled. The corpus is its own
reference, indexed in short blocks. Blocks are cut where the text itself says:
every window of ``window_words`` words picks the smallest hash among its short
word runs (its anchor), and neighbouring windows with one anchor form a block.
Equal passages are therefore cut alike wherever they stand, and all text that
could match a block is found under the block's anchor.

* Documents are parsed greedily: a block whose anchor occurs nowhere else ends
  a factor; blocks that occur again in full extend one. No words are compared.
* Where an anchor has different blocks, one copy ends and another goes on. At
  such factor boundaries every window is compared with the others there; one
  copy of each block stands for all.

A factor reaches ``window_words`` words or more by construction; every word
that one of its windows covers is a duplicate. The result is exact (to 128-bit
hashes): a word goes if and only if it is in a window whose words also start
somewhere else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.textbytes import Rolling, Words, map_text, mix, pack_text
from inkwell.session import shared_dir

WINDOW_WORDS = 35

_POSITION = np.uint64((1 << 28) - 1)
_SECOND_BASE = 0xD6E8FEB86659FD93


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest value of every run of ``span`` values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    extra = span - width
    return np.minimum(values[:-extra], values[extra:]) if extra else values


def _windows(words: Words, size: int) -> np.ndarray:
    """First words of all windows that lie in one document."""
    if len(words) < size:
        return np.zeros(0, np.int64)
    doc = words.document()
    return np.flatnonzero(doc[:len(doc) - size + 1] == doc[size - 1:])


def _blocks(batch: pa.RecordBatch, size: int) -> pa.RecordBatch | None:
    """The blocks of a batch: anchor, hash of all its words, document, first window, windows, equal blocks in a row."""
    words = Words(batch.column("text"))
    start = _windows(words, size)
    if not len(start):
        return None
    run = max(1, size // 4)
    rolling = Rolling(words.hashes())
    at = np.arange(len(words) - run + 1)
    grams = rolling.ranges(at, at + run)
    chosen = _least(grams & ~_POSITION | at.astype(np.uint64) & _POSITION, size - run + 1)[start]
    opens = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    first, count = start[opens], np.diff(np.append(opens, len(start)))
    offset = (chosen[opens] - first.astype(np.uint64)) & _POSITION
    anchor = grams[first + offset.astype(np.int64)]
    content = rolling.ranges(first, first + count + size - 1)
    doc = words.document()[first]
    # A word said over and over gives one equal block after the other; they make one row.
    fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]) | (doc[1:] != doc[:-1]))
    lead = np.flatnonzero(fresh)
    columns = {
        "anchor": anchor[lead].view(np.int64), "content": content[lead].view(np.int64),
        "start": (first - words.first[doc])[lead].astype(np.int32),
        "windows": np.add.reduceat(count, lead).astype(np.int32),
        "copies": np.diff(np.append(lead, len(fresh))).astype(np.int32),
    }
    return pa.RecordBatch.from_pydict(
        {"doc": batch.column("doc").take(pa.array(doc[lead])), "digest": batch.column("digest").take(pa.array(doc[lead]))}
        | {k: pa.array(v) for k, v in columns.items()})


def _spans(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, ...]:
    """The listed runs of windows: document in the batch, first word in the batch, number of windows, other fields."""
    spans = batch.column("spans")
    doc = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()) * np.asarray(spans.is_valid()))
    flat = spans.flatten()
    start, *others = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(flat.type.num_fields))
    return doc, words.first[doc] + start, *others


def _boundary_windows(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Two hashes of every window in the listed runs."""
    words = Words(batch.column("text"))
    doc, first, count, known = _spans(batch, words)
    at = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    doc = np.repeat(doc, count)
    codes = words.hashes()
    one, two = Rolling(codes), Rolling(mix(codes), _SECOND_BASE)
    return pa.RecordBatch.from_pydict({
        "doc": batch.column("doc").take(pa.array(doc)), "digest": batch.column("digest").take(pa.array(doc)),
        "start": pa.array((at - words.first[doc]).astype(np.int32)), "known": pa.array(np.repeat(known, count) > 0),
        "one": pa.array(one.ranges(at, at + size).view(np.int64)),
        "two": pa.array(two.ranges(at, at + size).view(np.int64))})


def _cut(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Take the words that the listed runs of windows cover out of the texts."""
    words = Words(batch.column("text"))
    doc, first, count = _spans(batch, words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + count + size - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
    texts = batch.column("text").to_pylist()
    edges = np.append(words.start, len(words.data))
    for i in np.flatnonzero(removed):
        low, high = words.first[i], words.first[i + 1]
        turn = np.flatnonzero(np.diff(gone[low:high], prepend=False, append=False))  # a run goes, a run stays, ...
        cuts = np.where(low + turn < high, edges[low + turn], words.bounds[i + 1])
        keep = np.concatenate([[words.bounds[i]], cuts, [words.bounds[i + 1]]])
        texts[i] = b"".join(words.data[a:b].tobytes() for a, b in keep.reshape(-1, 2)).decode()
    return pa.RecordBatch.from_pydict({
        "row": batch.column("row"), "text": pa.array(texts, pa.string()),
        "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed)})


def remove_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, without the words of repeated passages; adds n_words and n_removed.

    A passage is repeated if ``window_words`` or more consecutive words of it
    also start anywhere else, in another document or the same one. All copies
    go, the first one too. White space before kept words stays. A null text
    stays null with 0 words. Repeated rows are copies of each other. Columns
    named n_words or n_removed are replaced. An empty table gives an empty
    result.
    """
    shared_dir(docs.sparkSession)
    # A text belongs to its id and its own digest, so rows that share an id don't mix.
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"),
                        F.xxhash64(text_col).alias("digest"), F.col(text_col).cast("string").alias("text"))
    key = "doc long, digest long, "
    blocks = keyed.mapInArrow(map_text("text", lambda b: _blocks(b, window_words)),
                              key + "anchor long, content long, start int, windows int, copies int")
    index = blocks.groupBy("anchor").agg(
        F.sum("copies").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    matched = blocks.join(index.select("anchor", (F.col("low") == F.col("high")).alias("whole")), "anchor").withColumn(
        "span", F.struct("start", "windows")).checkpoint()
    # Where an anchor has several blocks, one copy of each stands for all its copies.
    mixed = matched.where("not whole")
    forms = mixed.groupBy("anchor", "content").agg(
        F.sum("copies").alias("n"), F.min(F.struct("doc", "digest", "span")).alias("first")).checkpoint()
    copied = mixed.join(forms.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    factors = matched.where("whole").select("doc", "digest", "span").union(copied.select("doc", "digest", "span"))

    edges = forms.select("first.doc", "first.digest", F.struct("first.span.start", "first.span.windows",
                         (F.col("n") > 1).cast("int").alias("known")).alias("span"))
    edges = edges.groupBy("doc", "digest").agg(F.collect_list("span").alias("spans"))
    windows = pack_text(keyed).join(edges, ["doc", "digest"]).mapInArrow(
        map_text("text", lambda b: _boundary_windows(b, window_words), packed=True),
        key + "start int, known boolean, one long, two long").checkpoint()
    again = windows.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").select("one", "two")
    found = windows.where("not known").join(again, ["one", "two"]).select(
        "doc", "digest", F.struct("start", F.lit(1).alias("windows")).alias("span"))
    spans = factors.union(found).groupBy("doc", "digest").agg(F.collect_list("span").alias("spans"))

    rest = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    row = F.struct(*[F.col(c) for c in rest if c != text_col]).alias("row")
    whole = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"),
                        F.xxhash64(text_col).alias("digest"), F.col(text_col).cast("string").alias("text"), row)
    schema = whole.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    cut = pack_text(whole).join(spans, ["doc", "digest"], "left").select("row", "text", "spans").mapInArrow(
        map_text("text", lambda b: _cut(b, window_words), packed=True), schema)
    return cut.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in rest],
                      "n_words", "n_removed")
