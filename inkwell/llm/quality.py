"""Text quality by positive-unlabelled learning.

Only good texts are trusted as labels. They are set against web text of unknown
quality, of which a known share (the class prior) is good too. The classifier
minimises the non-negative unbiased risk: the risk of calling unlabelled text
bad, less the part that its good texts must contribute, and never below zero.

A text is described by its form, not its topic or language: how often each
pair and triple of character classes occurs (letters by case, digits, white
space, each punctuation mark), and how much its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.llm.samples import labelled_texts
from inkwell.llm.textbytes import Words, flat_bytes, slices

SAMPLE_PER_CLASS = 2000

_PATTERNS = 2048
_EXTRA = 6
_SLICE = 1 << 18


def _character_classes() -> np.ndarray:
    """Lower-case letters (and all beyond ASCII) 1, upper case 2, digits 3, white space 4, line breaks 5, others their own."""
    table = np.ones(256, dtype=np.int64)
    for b in range(128):
        c = chr(b)
        table[b] = (1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 5 if c in "\n\r"
                    else 4 if c.isspace() else 6 + b)
    return table


_CLASSES = _character_classes()


def describe(texts: pa.Array) -> np.ndarray:
    """One row of features for each text."""
    data, bounds = flat_bytes(texts)
    n = len(texts)
    doc = np.repeat(np.arange(n), np.diff(bounds))
    classes = _CLASSES[data]
    rows = np.zeros((n, _PATTERNS + _EXTRA), np.float32)
    for size in (2, 3):
        if len(data) < size:
            continue
        code = np.full(len(data) - size + 1, size)
        for i in range(size):
            code = code * 137 + classes[i:len(data) - size + 1 + i]
        inside = doc[:len(code)] == doc[size - 1:]
        slot = (code * 2654435761 >> 15) % _PATTERNS
        counts = np.bincount((doc[:len(code)] * _PATTERNS + slot)[inside], minlength=n * _PATTERNS)
        rows[:, :_PATTERNS] += counts.reshape(n, _PATTERNS)
    rows[:, :_PATTERNS] = np.sqrt(rows[:, :_PATTERNS] / np.maximum(np.diff(bounds), 1)[:, None])

    words = Words(texts)
    total = np.diff(words.first)
    if len(words):
        said, of = words.hashes(), words.document()
        again = np.append(False, (said[1:] == said[:-1]) & (of[1:] == of[:-1]))
        kinds = np.zeros(n)
        order = np.lexsort((said, of))
        fresh = np.append(True, (said[order][1:] != said[order][:-1]) | (of[order][1:] != of[order][:-1]))
        np.add.at(kinds, of[order][fresh], 1)
        least = np.maximum(total, 1)
        rows[:, -6] = np.bincount(of, again, n) / least
        rows[:, -5] = kinds / least
        rows[:, -4] = np.bincount(of, words.end - words.start, n) / least / 10
    rows[:, -3] = np.log1p(total) / 10
    rows[:, -2] = total == 0
    rows[:, -1] = 1
    return rows


@dataclass
class QualityModel:
    """Weights of the features, and the share of good texts that the fit assumed."""

    weights: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(describe(texts) @ self.weights, -30, 30).astype(np.float64)))


def non_negative_fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
                     batch: int = 256, rate: float = 0.02, decay: float = 1e-4, seed: int = 3) -> np.ndarray:
    """Weights with the least non-negative risk (logistic loss), found with Adam.

    When a batch's risk of the bad class falls below zero, the fit has begun to
    explain the unlabelled texts one by one; that batch steps back instead.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(good.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        p, u = good[rng.integers(len(good), size=batch)], unlabelled[rng.integers(len(unlabelled), size=batch)]
        zp, zu = p @ weights, u @ weights
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad_slope = u.T @ su / batch - prior * (p.T @ sp) / batch
        slope = prior * (p.T @ (sp - 1)) / batch + bad_slope if bad_risk >= 0 else -bad_slope
        slope += decay * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope * slope
        weights -= rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return weights


def boundary(values: np.ndarray, prior: float, slack: float = 0.05) -> float:
    """Where the unlabelled values part into bad and good: the widest gap near the quantile that the prior gives."""
    ranked = np.sort(values)
    low, high = (int(np.clip((1 - prior + d) * len(ranked), 0, len(ranked) - 1)) for d in (-slack, slack))
    if low == high:
        return float(ranked[low])
    at = low + int(np.argmax(np.diff(ranked[low:high + 1])))
    return float(ranked[at] + ranked[at + 1]) / 2


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on about ``per_class`` trusted good texts and as many texts of ``docs`` of unknown quality.

    The class prior is estimated as the share of good texts among all labelled
    rows. Without good texts, or with nothing else, the model gives that share
    (one half without labels) for every text.
    """
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    prior = 0.5 if share is None else float(share)
    good, _ = labelled_texts(docs, labels.where(F.col(label) == 1), label, per_class, id_col, text_col)
    web, _ = labelled_texts(docs, docs.select(id_col, F.lit(0).alias("any")), "any", per_class, id_col, text_col)
    if not len(good) or not len(web) or not 0 < prior < 1:
        weights = np.zeros(_PATTERNS + _EXTRA)
        weights[-1] = np.log((prior + 1e-6) / (1 - prior + 1e-6))
        return QualityModel(weights, prior)

    def table(sample: pa.Table) -> np.ndarray:
        texts = sample.column("text").combine_chunks()
        return np.concatenate([describe(texts.slice(i, 256)) for i in range(0, len(texts), 256)])

    trusted, unlabelled = table(good), table(web)
    weights = non_negative_fit(trusted, unlabelled, prior)
    # The unbiased risk ranks texts well but leaves bad ones near the middle. Move the boundary to
    # one half, and the middle trusted text to the logistic value of 4 (0.98).
    cut = boundary(unlabelled @ weights, prior)
    reach = float(np.median(trusted @ weights)) - cut
    if reach > 0:
        weights[-1] -= cut
        weights *= 4 / reach
    return QualityModel(weights, prior)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with quality_score, from 0 to 1 (higher: better).

    Whole texts are scored; null and empty ones like a text without words. A
    column named quality_score is replaced.
    """
    keep = [f for f in docs.schema if f.name != "quality_score"]
    schema = T.StructType([*keep, T.StructField("quality_score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, _SLICE):
                for i in range(0, part.num_rows, 512):
                    rows = part.slice(i, 512)
                    yield rows.append_column("quality_score", pa.array(model.scores(rows.column(text_col)), pa.float64()))

    return docs.select(*[f.name for f in keep]).mapInArrow(run, schema)
