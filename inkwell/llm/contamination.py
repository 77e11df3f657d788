"""Find benchmark items in a corpus, copied or paraphrased, by latent semantic retrieval.

1. Common words: those that make up over ``COMMON`` of the corpus. They are
   counted over all distinct runs of words, so a passage that many documents
   repeat counts once and can't make its own words common. All others are telling.
2. Latent space: a randomised singular value decomposition of the TF-IDF
   weights of the passages' telling words. Its products with the passage matrix
   are summed in tasks.
3. Candidates: overlapping windows of every document, as long as the passages
   they are compared with need. In the latent space, the product of a window and
   a passage is at least the weight of the passage's telling words in the
   window. Windows with as much as the checks imply are candidates, so every
   text that would pass them is checked.
4. Checks, word by word: the longest common subsequence of passage and window.
   Most of a passage in order is a copy. With half of it, the text is a
   paraphrase if it also has the telling words of the item's answer; if the item
   has no answer to go by, somewhat more of it has to be there.

Passages with too few telling words to search by (very short ones, or sayings of
common words only) are found by the hash of all their words in a row.

The benchmark is taken in passes of about ``PER_PASS`` passages. The latent space
has as many dimensions as the pass has passages, so no passage is lost to the
reduction. One scan of the corpus searches up to ``SCAN_PASSES`` passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.textbytes import Rolling, Words, map_text, mix

PER_PASS = 256
SCAN_PASSES = 4
COMMON = 1 / 400
#: Bytes of text whose runs of words one task compares at a time; a larger corpus has more such groups.
GROUP_BYTES = 1 << 24
#: Common words are known by so many leading bits of their hash.
WORD_BITS = 21

PASSAGE_WORDS = 64  # one bit each
#: Passages of up to so many words share windows of 5/2 that length, a new one every half length: any text
#: of up to twice the length lies within one window.
LENGTHS = (8, 16, 32, 64)

COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.5
UNANSWERED_SHARE = 0.6
#: Shorter passages are only searched as a whole. Neither a single word nor a few common ones tell anything.
MIN_ITEM_WORDS = 5
MIN_RUN_WORDS = 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of a batch, without case and punctuation, and their hashes."""
    words = Words(column, _BREAKS, _LOWER)
    return words, words.hashes()


def _codes(said: np.ndarray) -> np.ndarray:
    return said >> np.uint64(64 - WORD_BITS)


def find_common_words(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Codes of the words that begin and end over ``COMMON`` of the distinct three-word runs of all texts.

    Each word of a repeated passage has the same neighbours on one side at least,
    so the smaller of its two counts doesn't grow with the copies. Every run is
    counted: it travels as 8 bytes, codes of its outer words and bits of the
    middle one, to the group that holds all its copies.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    groups = np.uint64(min(1 << 16, 1 + size // GROUP_BYTES))
    closing, middle = np.uint64(64 - 2 * WORD_BITS), np.uint64(2 * WORD_BITS)

    def runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, said = _words(batch.column(0))
        of = words.document()
        at = np.flatnonzero(of[:-2] == of[2:])
        opens, between, closes = said[at], said[at + 1], said[at + 2]
        run = _codes(opens) << np.uint64(64 - WORD_BITS) | _codes(closes) << closing | between >> middle
        group = (mix(mix(mix(opens) + between) + closes) % groups).astype(np.uint16)
        order = np.argsort(group, kind="stable")
        found, start = np.unique(group[order], return_index=True)
        parts = np.split(run[order], start[1:]) if len(found) else []
        return pa.RecordBatch.from_pydict({"part": pa.array(found, pa.int32()),
                                           "runs": pa.array([p.tobytes() for p in parts], pa.binary())})

    def count(group: pa.Table) -> pa.Table:
        run = np.sort(np.frombuffer(b"".join(group.column("runs").to_pylist()), np.uint64))
        run = run[np.append(True, run[1:] != run[:-1])]
        opens, closes = (np.bincount(codes.astype(np.int64), minlength=1 << WORD_BITS)
                         for codes in (_codes(run), _codes(run << np.uint64(WORD_BITS))))
        # Runs are dealt by their hash, so a common word has about its share in each large group.
        least = COMMON / 2 * len(run) if len(run) > 100_000 else 1
        word = np.flatnonzero(np.maximum(opens, closes) >= least)
        return pa.table({"word": np.append(word, -1), "opens": np.append(opens[word], len(run)),
                         "closes": np.append(closes[word], len(run))})

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counts = texts.mapInArrow(map_text("text", runs), "part int, runs binary").repartition(int(groups), "part").groupBy("part").applyInArrow(
        count, "word long, opens long, closes long").groupBy("word").agg(
        F.least(F.sum("opens"), F.sum("closes")).alias("n"))
    # The first row is the number of all runs. No more than 1 / COMMON words can begin over COMMON of them.
    top = counts.orderBy(F.desc("n"), "word").limit(1 + int(1 / COMMON)).collect()
    return np.array([r.word for r in top[1:] if r.n > max(3, COMMON * top[0].n)], np.uint64)


def is_common(said: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which of the hashed words are common."""
    return np.isin(_codes(said), common)


def cut_passages(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> DataFrame:
    """(item, passage, answer): items cut into overlapping passages of PASSAGE_WORDS words.

    An item without an answer column is answered by its last sentence, or by
    nothing if that is the whole item.
    """
    split = lambda text: F.filter(F.split(text, r"[\x00-\x7F&&[^A-Za-z0-9]]+"), lambda w: w != "")
    half = PASSAGE_WORDS // 2
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - half - 1), F.lit(half))
    last = F.regexp_extract(F.trim(text_col), r"([^.!?\n]+)[.!?\s]*$", 1)
    answer = F.col(answer_col) if answer_col else F.when(F.size(split(last)) < F.size(split(F.col(text_col))), last)
    return benchmark.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("item"), split(F.col(text_col)).alias("words"), answer.alias("answer")).where(
        F.size("words") >= MIN_RUN_WORDS).select("item", "answer", "words", F.explode(starts).alias("start")).select(
        "item", F.array_join(F.slice("words", F.col("start") + 1, PASSAGE_WORDS), " ").alias("passage"), "answer")


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def latent_axes(passages: DataFrame, telling: np.ndarray, weight: np.ndarray, rank: int, rounds: int = 3) -> np.ndarray:
    """Right singular vectors (telling words x rank) of the TF-IDF matrix of ``passages``; ``weight`` is each word's IDF.

    Starts from random directions and multiplies them by the matrix and its
    transpose, one row block to a task, orthogonalising after each round.
    """
    size = len(telling)
    basis = np.linalg.qr(np.random.default_rng(9).normal(size=(size, min(rank, size))))[0]
    for _ in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                matrix = _counts(batch.column(0), telling) * weight
                total += matrix.T @ (matrix @ basis)
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

        parts = passages.select("passage").coalesce(4).mapInArrow(multiply, "sums binary").toLocalIterator()
        basis = np.linalg.qr(sum(np.frombuffer(p.sums).reshape(basis.shape) for p in parts))[0]
    return basis


def _places(known: np.ndarray, said: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted array ``known``; its length for words that aren't there."""
    maybe = np.zeros(1 << 16, bool)
    maybe[known >> np.uint64(48)] = True
    out = np.full(len(said), len(known))
    at = np.flatnonzero(maybe[said >> np.uint64(48)])
    place = np.minimum(np.searchsorted(known, said[at]), len(known) - 1)
    same = known[place] == said[at]
    out[at[same]] = place[same]
    return out


def _counts(column: pa.Array, telling: np.ndarray) -> np.ndarray:
    words, said = _words(column)
    out = np.zeros((len(column), len(telling) + 1))
    np.add.at(out, (words.document(), _places(telling, said)), 1)
    return out[:, :-1]


def subsequence_lengths(masks: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray,
                        passage: np.ndarray) -> np.ndarray:
    """``common_words`` of many passages at once, each with its own text[start:end].

    ``masks`` has, for each word and passage, one bit for each place of the word
    in the passage; the last word is none of any passage.
    """
    row = np.full(len(start), ~np.uint64(0))
    for i in range(int((end - start).max(initial=0))):
        word = np.where(start + i < end, text[np.minimum(start + i, len(text) - 1)], len(masks) - 1)
        hit = row & masks[word, passage]
        row = row + hit | row - hit
    return 64 - np.bitwise_count(row).astype(np.int64)


@dataclass
class Pass:
    """What a task needs to know of one pass of the benchmark."""

    items: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    common: np.ndarray
    telling: np.ndarray
    weight: np.ndarray
    axes: np.ndarray
    latent: np.ndarray

    def __post_init__(self) -> None:
        self.sizes = np.array([len(w) for w in self.words])
        self.told = [w[~is_common(w, self.common)] for w in self.words]
        self.least = np.array([self._least_told(*x) for x in zip(self.words, self.told, self.answers, strict=True)])
        self.needed = np.array([np.sort(self.weight[np.searchsorted(self.telling, told)] ** 2)[:n].sum() if n else np.inf
                                for told, n in zip(self.told, self.least, strict=True)])
        self.known = np.unique(np.concatenate(self.words))

    @staticmethod
    def _least_told(words: np.ndarray, told: np.ndarray, answer: np.ndarray) -> int:
        """How many telling words of a passage any copy or paraphrase has; 0 if it is found by all its words in a row."""
        if not len(told) or len(words) < MIN_ITEM_WORDS:
            return 0
        rest = len(words) - len(told)
        copied = np.ceil(COPY_SHARE * len(words)) - rest
        share = PARAPHRASE_SHARE if len(answer) else UNANSWERED_SHARE
        return int(max(1, min(copied, max(np.ceil(share * len(words)) - rest, np.isin(told, answer).sum()))))

    @cached_property
    def runs(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Passages that are searched as a whole: their length, hashes of all their words in order, and passages."""
        whole = [(len(self.words[p]), int(Rolling(self.words[p]).ranges(np.array([0]), np.array([len(self.words[p])]))[0]), p)
                 for p in np.flatnonzero(self.least == 0) if len(self.told[p]) or len(self.words[p]) >= MIN_ITEM_WORDS]
        return [(size, *map(np.array, zip(*sorted((h, p) for n, h, p in whole if n == size), strict=True)))
                for size in sorted({n for n, _, _ in whole})]

    @cached_property
    def masks(self) -> np.ndarray:
        """Built in the task: it is much larger than the words it comes from."""
        out = np.zeros((len(self.known) + 1, len(self.words)), np.uint64)
        for p, words in enumerate(self.words):
            np.bitwise_or.at(out[:, p], np.searchsorted(self.known, words), np.uint64(1) << np.arange(len(words), dtype=np.uint64))
        return out

    @cached_property
    def spaces(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each of LENGTHS: its passages, and words and passages in the part of the latent space that these span."""
        out = []
        for shorter, length in zip((0, *LENGTHS), LENGTHS, strict=False):
            passages = np.flatnonzero((self.sizes > shorter) & (self.sizes <= length) & np.isfinite(self.needed))
            if len(passages):
                part = np.linalg.qr(self.latent[passages].T)[0]
                out.append((length, passages, (self.weight[:, None] * self.axes @ part).astype(np.float32),
                            (self.latent[passages] @ part).T.astype(np.float32)))
        return out

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words, said = _words(batch.column("text"))
        if not len(words):
            return None
        text = _places(self.known, said)
        slot = np.append(_places(self.telling, self.known), len(self.telling))[text]
        tells = np.flatnonzero(slot < len(self.telling))
        slot = slot[tells]
        found: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for length, passages, axes, latent in self.spaces:
            # Windows end with their document; a short text is one window.
            window, stride = length * 5 // 2, length // 2
            counts = np.diff(words.first)
            windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - window) // stride)), 0)
            doc = np.repeat(np.arange(len(counts)), windows)
            start = words.first[doc] + stride * (np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows))
            end = np.minimum(start + window, words.first[doc + 1])
            a, b = np.searchsorted(tells, start), np.searchsorted(tells, end)
            likely = np.flatnonzero(b - a >= self.least[passages].min())
            for i in range(0, len(likely), 1024):
                at = likely[i:i + 1024]
                opens, closes = a[at] - a[at[0]], b[at] - a[at[0]]
                edges, edge = np.unique(np.stack([opens, closes]), return_inverse=True)
                total = np.zeros((len(edges), axes.shape[1]), np.float32)
                np.cumsum(np.add.reduceat(axes[slot[a[at[0]]:b[at[-1]]]], edges[:-1], axis=0), axis=0, out=total[1:])
                sums = total[edge[1]] - total[edge[0]]
                # Every word weighs one or more, which leaves room for rounding.
                r, p = np.nonzero(sums @ latent > self.needed[passages] - 0.25)
                r, p = at[r], passages[p]
                share = subsequence_lengths(self.masks, text, start[r], end[r], p) / self.sizes[p]
                for k in np.flatnonzero(share >= PARAPHRASE_SHARE):
                    self._check(found, int(doc[r[k]]), p[k], share[k], said, start[r[k]], end[r[k]], words.first)
        rolling = Rolling(said) if self.runs else None
        for size, hashes, passages in self.runs:
            start = np.arange(max(0, len(said) - size + 1))
            run = rolling.ranges(start, start + size)
            for at in np.flatnonzero(_places(hashes, run) < len(hashes)):
                doc = int(np.searchsorted(words.first, at, side="right")) - 1
                if at + size <= words.first[doc + 1]:
                    for p in passages[hashes == run[at]]:
                        found[doc, self.items[p]] = (1.0, 1.0, False)
        if not found:
            return None
        rows = sorted(found)
        return pa.RecordBatch.from_pydict({
            "doc": batch.column("doc").take(pa.array([d for d, _ in rows])), "item": pa.array([i for _, i in rows], pa.int64()),
            **{name: pa.array([found[r][k] for r in rows]) for k, name in enumerate(("share", "cosine", "paraphrase"))}})

    def _check(self, found: dict, doc: int, passage: int, share: float, said: np.ndarray, start: int, end: int,
               first: np.ndarray) -> None:
        item, key = self.words[passage], (doc, self.items[passage])
        if key in found and found[key][0] == 1:
            return
        text, answer, told = said[start:end], self.answers[passage], self.told[passage]
        answered = np.isin(answer, text).all() if len(answer) else share >= UNANSWERED_SHARE
        # A copy with insertions can go on outside the window.
        around = said[max(first[doc], start - len(item)):min(first[doc + 1], end + len(item))]
        share = common_words(item, around) / len(item)
        copied = share >= COPY_SHARE
        if copied or answered:
            cosine = np.isin(told, text).sum() / np.sqrt(len(told) * (~is_common(text, self.common)).sum())
            found[key] = max(found.get(key, (0.0, 0.0, True)), (share, min(1.0, float(cosine)), not copied))


def _prepare(passages: DataFrame, common: np.ndarray) -> Pass | None:
    rows = passages.toArrow()  # one pass of the benchmark
    if not len(rows):
        return None
    texts = rows.column("passage").combine_chunks()
    words, said = _words(texts)
    telling = np.unique(said[~is_common(said, common)])
    often = (_counts(texts, telling) > 0).sum(axis=0)
    weight = 1 + np.log(len(rows) / np.maximum(1, often))
    axes = latent_axes(passages, telling, weight, len(rows))
    cut = lambda w, s: [s[a:b] for a, b in zip(w.first[:-1], w.first[1:], strict=True)]
    answers = [a[~is_common(a, common)] for a in cut(*_words(rows.column("answer").combine_chunks()))]
    return Pass(rows.column("item").to_pylist(), cut(words, said), answers, common, telling, weight, axes,
                _counts(texts, telling) * weight @ axes)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """(doc_id, item_id, share, cosine, paraphrase): one row for each benchmark item found in a document.

    ``share`` is how much of an item's passage the text has in order, and
    ``paraphrase`` is false for copies. Whole texts are searched. Items of under
    MIN_ITEM_WORDS words, or of common words only, are found as exact copies. Null
    texts match nothing, nor do null items, those of a single word and those of
    a few common words. Rows without an id are left out. Ids of both tables are
    whole numbers. Repeated documents and items give one row. An empty corpus or
    benchmark gives an empty result.
    """
    passages = cut_passages(benchmark, item_id_col, item_text_col, answer_col).dropDuplicates()
    count = passages.count()
    common = find_common_words(docs, text_col)
    picked = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"),
                                                         F.col(text_col).cast("string").alias("text"))
    schema = "doc long, item long, share double, cosine double, paraphrase boolean"
    passes = -(-count // PER_PASS)
    parts = [_prepare(passages.where(F.pmod(F.xxhash64("item", "passage"), F.lit(passes)) == i), common) for i in range(passes)]
    parts = [p for p in parts if p is not None]

    def scan(group: list[Pass]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in group:
                    yield from map_text("text", part.search)(iter([batch]))
        return picked.mapInArrow(search, schema)

    results = [scan(parts[i:i + SCAN_PASSES]) for i in range(0, len(parts), SCAN_PASSES)]
    if not results:
        results = [docs.sparkSession.createDataFrame([], schema)]
    best = reduce(DataFrame.union, results).groupBy("doc", "item").agg(
        F.max(F.struct("share", "cosine", (~F.col("paraphrase")).alias("copied"))).alias("best"))
    return best.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "best.share", "best.cosine",
                       (~F.col("best.copied")).alias("paraphrase"))
