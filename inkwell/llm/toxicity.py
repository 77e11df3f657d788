"""Toxicity scores from a small convolutional text classifier, trained and applied with numpy in Spark tasks.

A word's embedding is the sum of three rows of a hashed table: for the word and
for its first letters, so inflected and compound forms share what is learned.
Filters of several widths slide over the embedded words; each filter's largest
response in the text (max pooling) feeds a logistic output. The score doesn't
use the language; languages only have their own decision thresholds.

The model learns from all labelled texts. These are dealt over tasks; each goes
on from the same model with its own part, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.llm.textbytes import Words, slices

ROWS = 1 << 15
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (None, 4, 6)
#: Labelled texts that one task learns from before the tasks' models are averaged, and how often that is done.
TASK_TEXTS = 8192
ROUNDS = 3
#: Labelled ids that one scan of the texts looks for. They are broadcast, so that only labelled texts are shuffled.
SCAN_IDS = 1 << 21

_SLICE = 1 << 18
_PIECES = 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: All ASCII characters but letters and digits separate words.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (the last row is padding), and each text's first word.

    Every text is followed by padding, so that a filter never sees two texts
    and an empty text has a response too.
    """
    words = Words(column, _BREAKS, _LOWER)
    pad = max(WIDTHS)
    starts = words.first[:-1] + pad * np.arange(len(column))
    at = np.arange(len(words)) + pad * words.document()
    rows = np.full((len(words) + pad * len(column), len(PREFIXES)), ROWS, dtype=np.int32)
    for i, prefix in enumerate(PREFIXES):
        rows[at, i] = (words.hashes(prefix) + np.uint64(i)) % np.uint64(ROWS)
    return rows, starts


@dataclass
class TextCnn:
    """The model: embeddings, one filter bank for each width, output weights."""

    table: np.ndarray
    banks: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    offset: float = 0.0
    prior: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> TextCnn:
        rng = np.random.default_rng(seed)
        table = rng.normal(0, 0.1, (ROWS + 1, DIMENSIONS)).astype(np.float32)
        table[ROWS] = 0
        banks = [rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        filters = FILTERS * len(WIDTHS)
        return cls(table, banks, np.zeros(filters, np.float32), rng.normal(0, 0.3, filters).astype(np.float32))

    def vector(self) -> np.ndarray:
        """Everything that is learnt, in a row."""
        parts = [self.table, *self.banks, self.bias, self.out, np.array([self.offset])]
        return np.concatenate([p.ravel() for p in parts]).astype(np.float32)

    @classmethod
    def of_vector(cls, vector: np.ndarray) -> TextCnn:
        filters = FILTERS * len(WIDTHS)
        sizes = [(ROWS + 1) * DIMENSIONS, *[w * DIMENSIONS * FILTERS for w in WIDTHS], filters, filters]
        table, *banks, bias, out, offset = np.split(vector.astype(np.float32), np.cumsum(sizes))
        banks = [b.reshape(w, DIMENSIONS, FILTERS) for w, b in zip(WIDTHS, banks, strict=True)]
        return cls(table.reshape(-1, DIMENSIONS), banks, bias, out, float(offset[0]))

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded words, and the response of every filter at every word."""
        embedded = self.table[rows].sum(axis=1)
        reply = np.zeros((len(rows), FILTERS * len(WIDTHS)), np.float32)
        for i, bank in enumerate(self.banks):
            part = reply[:, i * FILTERS:(i + 1) * FILTERS]
            for shift, weights in enumerate(bank):
                part[:len(rows) - shift] += embedded[shift:] @ weights
        return embedded, reply

    def logits(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        reply = self.responses(rows)[1]
        # Filters at a text's last places, which are padding, reach into the next text.
        ends = np.append(starts[1:], len(rows))
        for back in range(1, max(WIDTHS)):
            reply[ends - back] = -np.inf
        pooled = np.maximum.reduceat(reply, starts, axis=0)
        return np.maximum(pooled + self.bias, 0) @ self.out + self.offset

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.logits(*_tokens(texts)).astype(np.float64), -30, 30)))


def _fit(model: TextCnn, past: TextCnn, texts: pa.RecordBatch, share: float, epochs: int, seed: int) -> None:
    """Minimise the logistic loss, both classes weighing the same, with AdaGrad in batches of 32 texts.

    ``past`` holds the sums of squared slopes so far, ``share`` is that of toxic texts.
    """
    rng = np.random.default_rng(seed)
    shifts = [(i, s) for i, w in enumerate(WIDTHS) for s in range(w)]

    def step(value: np.ndarray, squares: np.ndarray, slope: np.ndarray, rate: float) -> None:
        squares += slope * slope
        value -= rate * slope / np.sqrt(squares)

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        batches = (texts.take(pa.array(order[i:i + 32])) for i in range(0, len(order), 32))
        for batch in (part for whole in batches for part in slices(whole, "text", _SLICE)):
            labels = batch.column("label").to_numpy()
            rows, starts = _tokens(batch.column("text"))
            embedded, reply = model.responses(rows)
            ends = np.append(starts[1:], len(rows))
            # The last places are padding, so the shifted filters stay inside the text.
            peak = np.stack([a + reply[a:b - max(WIDTHS) + 1].argmax(axis=0) for a, b in zip(starts, ends, strict=True)])
            pooled = np.take_along_axis(reply, peak, axis=0) + model.bias
            hidden = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ model.out + model.offset, -30, 30))) - labels
            error = (error * np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / 32).astype(np.float32)
            back = error[:, None] * model.out * (pooled > 0)
            slopes = np.zeros_like(model.table)
            touched = []
            for bank, shift in shifts:
                part = slice(bank * FILTERS, (bank + 1) * FILTERS)
                place, push = peak[:, part] + shift, back[:, part]
                weights = model.banks[bank][shift]
                slope = np.einsum("df,dfe->ef", push, embedded[place])
                at = rows[place].reshape(-1, len(PREFIXES))
                flow = (push[:, :, None] * weights.T[None]).reshape(-1, DIMENSIONS)
                for column in at.T:
                    np.add.at(slopes, column, flow)
                touched.append(at.ravel())
                step(model.banks[bank][shift], past.banks[bank][shift], slope, 0.03)
            used = np.unique(np.concatenate(touched))
            used = used[used < ROWS]
            past.table[used] += slopes[used] ** 2
            model.table[used] -= 0.1 * slopes[used] / np.sqrt(past.table[used])
            step(model.bias, past.bias, back.sum(axis=0), 0.03)
            step(model.out, past.out, hidden.T @ error, 0.03)
            past.offset += float(error.sum()) ** 2
            model.offset -= 0.03 * float(error.sum()) / past.offset ** 0.5


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, default: float = 0.5) -> float:
    """The threshold with the highest weighted F1, the middle of the gap where several scores would do."""
    order = np.argsort(-scores)
    s, y, w = scores[order], labels[order], weights[order]
    hit, taken = np.cumsum(w * y), np.cumsum(w)
    if not len(s) or hit[-1] == 0:
        return default
    f1 = 2 * hit / (taken + hit[-1])
    f1[:-1][s[:-1] == s[1:]] = -1  # equal scores can't be parted
    at = int(np.argmax(f1))
    below = s[at + 1] if at + 1 < len(s) else 0.0
    return default if below < default <= s[at] else float((s[at] + below) / 2)


def _learn_together(texts: DataFrame, model: TextCnn, past: TextCnn, tasks: int, share: float, epochs: int,
                    seed: int) -> tuple[TextCnn, TextCnn]:
    """Let every partition of ``texts`` go on from ``model``, and average what they have learnt.

    Each number is averaged by how much each task's texts had to say about it
    (the growth of its squared slopes), so a word counts where it occurs.
    """
    start, before = model.vector(), past.vector()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())])).combine_chunks()
        if not len(rows):
            return
        mine, squares = TextCnn.of_vector(start), TextCnn.of_vector(before)
        _fit(mine, squares, rows.to_batches()[0], share, epochs, seed)
        said = squares.vector() - before
        moved = (mine.vector() - start) * said
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array(range(_PIECES), pa.int32()), "task": pa.array([TaskContext.get().partitionId()] * _PIECES, pa.int32()),
            **{name: pa.array([p.tobytes() for p in np.array_split(v, _PIECES)], pa.binary())
               for name, v in (("moved", moved), ("said", said))}})

    def add(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("task")  # the same sum in every run
        sums = {name: sum(np.frombuffer(p, np.float32).astype(np.float64) for p in parts.column(name).to_pylist())
                for name in ("moved", "said")}
        return pa.table({"piece": parts.column("piece").slice(0, 1),
                         **{n: pa.array([v.tobytes()], pa.binary()) for n, v in sums.items()}})

    learnt = texts.select("text", "label").mapInArrow(learn, "piece int, task int, moved binary, said binary")
    rows = sorted(learnt.groupBy("piece").applyInArrow(add, "piece int, moved binary, said binary").collect())
    moved, said = (np.concatenate([np.frombuffer(r[i]) for r in rows]) for i in (1, 2))
    step = np.divide(moved, said, out=np.zeros_like(moved), where=said > 0)
    return TextCnn.of_vector(start + step), TextCnn.of_vector(before + said / tasks)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang", texts_seen: int = 24_000) -> TextCnn:
    """Fit the classifier on all labelled texts, and thresholds by language.

    A fifth of the texts sets the thresholds, the model learns from the others.
    Few texts are gone over until it has seen ``texts_seen``. Where only one
    class is known, every score is the share of toxic labels (one half without
    any labels).
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    tasks, scans = (-(-sum(sizes.values()) // n) for n in (TASK_TEXTS, SCAN_IDS))
    model = TextCnn.fresh()
    if len(sizes) < 2:
        return _constant(model, sizes)
    whole = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    parts = [known.where(F.pmod(F.xxhash64("id"), F.lit(scans)) == i) for i in range(scans)]
    texts = reduce(DataFrame.union, [whole.join(F.broadcast(part), "id") for part in parts]).withColumn(
        "place", F.xxhash64("id", "text")).repartition(tasks, "id").sortWithinPartitions("place").persist(StorageLevel.DISK_ONLY)
    try:
        held = F.pmod("place", F.lit(5)) == 4
        learnt = {r["label"]: r["count"] for r in texts.where(~held).groupBy("label").count().collect()}
        if len(learnt) < 2:
            return _constant(model, sizes)
        n = sum(learnt.values())
        past = TextCnn.of_vector(np.full(len(model.vector()), 1e-6))
        rounds, epochs = (ROUNDS, 1) if tasks > 1 else (1, max(1, min(40, texts_seen // n)))
        for number in range(rounds):
            model, past = _learn_together(texts.where(~held), model, past, tasks, learnt.get(1, 0) / n, epochs, 11 + number)
        # Every held text is counted; scores are told apart by four digits, which bounds the table.
        counts = score_toxicity(texts.where(held), model, lang_col="lang").where(F.col("lang").isNotNull()).groupBy(
            "lang", F.round("toxicity", 4).alias("score"), "label").count().toPandas()
    finally:
        texts.unpersist()
    for lang, rows in counts.groupby("lang"):
        y, n = rows["label"].to_numpy(), rows["count"].to_numpy()
        if min(n[y == 1].sum(), n[y == 0].sum()) >= 10:
            model.thresholds[lang] = best_threshold(rows["score"].to_numpy(), y, n)
    return model


def _constant(model: TextCnn, sizes: dict[int, int]) -> TextCnn:
    """A model that gives every text the share of toxic labels."""
    model.out[:] = 0
    model.prior = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
    model.offset = float(np.log((model.prior + 1e-6) / (1 - model.prior + 1e-6)))
    return model


def score_toxicity(docs: DataFrame, model: TextCnn, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All rows and columns of ``docs`` with toxicity (0 to 1) and toxic (at or over the language's threshold).

    Whole texts are scored; null and empty ones like a text without words.
    Languages without a threshold of their own, and null ones, use 0.5.
    Columns named toxicity or toxic are replaced.
    """
    keep = [f for f in docs.schema if f.name not in ("toxicity", "toxic")]
    schema = T.StructType([*keep, T.StructField("toxicity", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, _SLICE):
                yield part.append_column("toxicity", pa.array(model.scores(part.column(text_col)), pa.float64()))

    threshold = F.lit(0.5)
    for lang, value in sorted(model.thresholds.items()):
        threshold = F.when(F.col(lang_col) == lang, F.lit(value)).otherwise(threshold)
    scored = docs.select(*[f.name for f in keep]).mapInArrow(run, schema)
    return scored.withColumn("toxic", F.col("toxicity") >= threshold)
