"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are lower-cased and reduced to letters and single spaces. Runs of one to
four characters are counted in a hashed table and weighted by how rare they
are over all texts to learn from. The regression is trained text by text with
follow-the-regularised-leader, whose L1 part keeps useless n-grams at exactly
zero and whose L2 part keeps the others small. A temperature fitted on texts
kept back makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.llm.samples import labelled_texts
from inkwell.llm.textbytes import slices

BUCKETS = 1 << 14
SIZES = (1, 2, 3, 4)
SAMPLE_PER_LANGUAGE = 1500
UNDETERMINED = "und"

_SLICE = 1 << 18
_CHUNK = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's n-grams occur in a text; None if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    # Everything between words becomes one space, with one at either end.
    points = np.where(letter, points, 32).astype(np.uint32)
    points = np.concatenate([[32], points[letter | np.append(True, letter[:-1])], [32]]).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(points), _CHUNK):
        part = points[start:start + _CHUNK + max(SIZES) - 1]
        code = np.zeros(len(part), np.uint32)
        for size in SIZES:
            if len(part) < size:
                break
            code = (code[:len(part) - size + 1] + part[size - 1:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
            counts += np.bincount(code[:_CHUNK] % np.uint32(BUCKETS), minlength=BUCKETS)
    return counts


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and how many texts have letters; over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(BUCKETS + 1)), "n": pa.array(seen)})

    found = docs.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS + 1, np.int64)  # one row for each bucket comes back, whatever the input
    for row in found.collect():
        total[row.bucket] = row.n
    return total[:-1], int(total[-1])


@dataclass
class LanguageModel:
    """Languages, n-gram weights (languages x buckets), inverse document frequencies and temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """The non-zero TF-IDF values of a text, scaled to length one: (buckets, values)."""
        counts = ngram_counts(text)
        if counts is None:
            return None
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / max(np.sqrt(values @ values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        found = self.features(text)
        if found is None or not self.languages:
            return UNDETERMINED, 0.0
        at, values = found
        chances = _softmax(self.weights[:, at] @ values / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def ftrl(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4,
         alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 5) -> np.ndarray:
    """Weights (classes x buckets) by follow-the-regularised-leader with elastic-net penalties."""
    z, n = np.zeros((classes, BUCKETS)), np.zeros((classes, BUCKETS))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            at, values = samples[i]
            w = weights(z[:, at], n[:, at])
            error = _softmax(w @ values)
            error[labels[i]] -= 1
            slope = error[:, None] * values
            grown = n[:, at] + slope * slope
            z[:, at] += slope - (np.sqrt(grown) - np.sqrt(n[:, at])) / alpha * w
            n[:, at] = grown
    return weights(z, n)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least logistic loss, from a grid of 60 between 1/20 and 20."""
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                 per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the texts and non-null languages of ``docs``.

    Document frequencies cover every row; the regression sees about
    ``per_language`` texts of each language, every fifth of which only sets the
    temperature. Without any usable text the model knows no language.
    """
    known = docs.where(F.col(lang_col).isNotNull())
    frequencies, total = document_frequencies(known, text_col)
    idf = np.log((1 + total) / (1 + frequencies)) + 0.1
    sample, sizes = labelled_texts(known, known.select(id_col, lang_col), lang_col, per_language, id_col, text_col)
    languages = sorted(sizes)
    model = LanguageModel(languages, np.zeros((len(languages), BUCKETS)), idf)
    pairs = [(f, languages.index(lang)) for text, lang in zip(*(sample.column(c).to_pylist() for c in ("text", "label")),
                                                              strict=True) if (f := model.features(text)) is not None]
    if not pairs:
        return LanguageModel([], model.weights, idf)
    kept = [p for i, p in enumerate(pairs) if i % 5 == 4]
    used = [p for i, p in enumerate(pairs) if i % 5 != 4]
    model.weights = ftrl([f for f, _ in used], np.array([k for _, k in used]), len(languages))
    if kept:
        logits = np.stack([model.weights[:, at] @ values for (at, values), _ in kept])
        model.temperature = _temperature(logits, np.array([k for _, k in kept]))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with lang_pred and lang_score (its probability).

    Whole texts are read. Null texts and texts without a letter get "und" with
    score 0. Columns named lang_pred or lang_score are replaced.
    """
    keep = [f for f in docs.schema if f.name not in ("lang_pred", "lang_score")]
    schema = T.StructType([*keep, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, _SLICE):
                found = [model.predict(text.as_py()) for text in part.column(text_col)]
                yield part.append_column("lang_pred", pa.array([f[0] for f in found], pa.string())).append_column(
                    "lang_score", pa.array([f[1] for f in found], pa.float64()))

    return docs.select(*[f.name for f in keep]).mapInArrow(run, schema)
