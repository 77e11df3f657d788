"""SentencePiece encoding and decoding that shares work between words with common beginnings.

A text is a sequence of marked words: runs of the space mark with the letters
that follow. No piece reaches over the start of a marked word, so each distinct
word is encoded once. The distinct words are sorted, which lays out their trie
depth first: going from one word to the next keeps the forward states of their
common prefix and computes only the new ones.

A forward state holds the best last piece of the prefix and its score. In a
unigram model that is the piece with the highest total score (Viterbi). In a
merge (BPE) model the best path isn't the one with the highest sum but the one
that merging by rank ends in; its last piece is the only one that no earlier
merge would have broken up, given the state before it.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from inkwell.llm.textbytes import slices

MARK = "▁"

#: Bytes of encoded words, and pairs of pieces, that a Python worker keeps for its next texts.
CACHED_BYTES = 80 << 20
CACHED_PAIRS = 200_000

#: What an entry of a cache takes beside its text, about.
_ENTRY_BYTES = 170


class RecentWords:
    """The encoded words that were last used, in at most CACHED_BYTES: two halves, of which the older one is let go."""

    def __init__(self) -> None:
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.size = 0

    def known(self, words: set[str]) -> dict[str, bytes]:
        found = {w: self.new[w] for w in words & self.new.keys()}
        return found | {w: self.old[w] for w in words & self.old.keys() if w not in found}

    def keep(self, encoded: dict[str, bytes]) -> None:
        for word, ids in encoded.items():
            if word not in self.new:
                self.size += len(word) + len(ids) + _ENTRY_BYTES
                if self.size > CACHED_BYTES // 2:
                    self.old, self.new, self.size = self.new, {}, 0
                self.new[word] = ids


_RECENT: dict[int, RecentWords] = {}
_STABLE: dict[int, dict[int, bool]] = {}


class PieceModel:
    """The pieces of a SentencePiece model file, read on the driver and sent to the tasks.

    ``merges`` says how the file's model picks pieces: by merge rank (BPE) or
    by the highest total score (unigram).
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], hidden: set[int],
                 merges: bool, dummy_prefix: bool = True):
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        self.merges, self.dummy_prefix = merges, dummy_prefix
        self.ids = {p: i for i, p in enumerate(pieces) if i not in hidden}
        self.longest = max(map(len, self.ids), default=1)
        self.unknown_score = min(scores, default=0.0) - 10
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("the model has pieces that reach over the start of a word")
        # Merging never crosses a line break that is in no longer piece.
        stop = "" if any("\n" in p and len(p) > 1 for p in self.ids) else "\n"
        self.words = re.compile(f"{MARK}*[^{MARK}{stop}]+|{MARK}+" + ("|\n" if stop else ""))
        self.parts: dict[int, tuple[int, int]] = {}
        # Names the model in the workers' caches.
        self.key = zlib.crc32(repr((merges, dummy_prefix, pieces, scores, sorted(hidden))).encode())
        if merges:
            self._split_pieces()

    @classmethod
    def load(cls, path: str, merges: bool | None = None) -> PieceModel:
        """The model in a file. Unless ``merges`` says so, the scores tell its kind: merge ranks are whole numbers, 0, -1, -2, ..."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        byte_ids = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        hidden = {i for i in range(size) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        scores = [model.get_score(i) for i in range(size)]
        if merges is None:
            merges = all(scores[i] == int(scores[i]) for i in range(size) if i not in hidden)
        return cls(pieces, scores, byte_ids, hidden, merges,
                   model.encode("a", out_type=str)[0].startswith(MARK))

    def _split_pieces(self) -> None:
        """For each piece, the two pieces whose merge makes it; pieces that merging never makes are dropped."""
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            if len(piece) == 1:
                continue
            state: list = [None]
            self._extend_by_merging(piece[:-1], state)
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None and state[cut] == left and self._stable(left, right, self.scores[i]):
                    self.parts[i] = (left, right)
                    break
            else:
                del self.ids[piece]
        _STABLE.pop(self.key, None)

    def _stable(self, left: int, right: int, below: float = -np.inf) -> bool:
        """Whether two neighbouring pieces stay apart while all merges that score over ``below`` are made.

        Goes back in time from the finished pieces. At each moment the ends
        that touch are known; they would have merged if their union outranks
        the next merge on either side. Of equal ranks, the left one is first.
        """
        limit, limit_is_right = below, False
        while True:
            union = self.ids.get(self.pieces[left] + self.pieces[right])
            if union is not None:
                score = self.scores[union]
                if score > limit or score == limit and limit_is_right:
                    return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            # The later merge of the two is undone first.
            if b is not None and (a is None or self.scores[right] <= self.scores[left]):
                limit, limit_is_right, right = self.scores[right], True, b[0]
            else:
                limit, limit_is_right, left = self.scores[left], False, a[1]

    def _extend_by_merging(self, word: str, state: list) -> None:
        """Add the last piece of each longer prefix of ``word`` to those of the shorter ones; None for an unknown character."""
        ids, pairs, longest, size = self.ids, _STABLE.setdefault(self.key, {}), self.longest, len(self.pieces)
        if len(pairs) > CACHED_PAIRS:
            pairs.clear()
        for end in range(len(state), len(word) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                piece = ids.get(word[start:end])
                if piece is None:
                    continue
                before = state[start]
                if before is None:
                    break
                pair = before * size + piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._stable(before, piece)
                if fits:
                    break
            else:
                piece = None
            state.append(piece)

    def _extend_by_score(self, word: str, state: list) -> None:
        """Add the best total score and the last piece of each longer prefix of ``word``."""
        for end in range(len(state), len(word) + 1):
            best = (state[end - 1][0] + self.unknown_score, None)
            for start in range(max(0, end - self.longest), end):
                piece = self.ids.get(word[start:end])
                if piece is not None:
                    score = state[start][0] + self.scores[piece]
                    if best[1] is None or score > best[0]:
                        best = (score, piece)
            state.append(best)

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The piece ids (as 32-bit integers) of every word, by a walk through the words' trie."""
        extend: Callable = self._extend_by_merging if self.merges else self._extend_by_score
        state: list = [None if self.merges else (0.0, None)]
        done, last = {}, ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(last, word, strict=False):
                if a != b:
                    break
                shared += 1
            del state[shared + 1:]
            extend(word, state)
            last = word
            found, end = [], len(word)
            while end:
                piece = state[end] if self.merges else state[end][1]
                if piece is None:  # a character of its own, spelled in bytes
                    found += [self.byte_ids.get(b, 0) for b in reversed(word[end - 1].encode())]
                    end -= 1
                else:
                    found.append(piece)
                    end -= len(self.pieces[piece])
            done[word] = array("i", found[::-1]).tobytes()
        return done

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """The ids of each text, as packed 32-bit integers."""
        recent = _RECENT.setdefault(self.key, RecentWords())
        split = [self.words.findall((MARK if self.dummy_prefix else "") + t.replace(" ", MARK)) if t else [] for t in texts]
        words = set().union(*split)
        known = recent.known(words)
        known |= self.encode_words(words - known.keys())
        recent.keep(known)
        return [None if t is None else b"".join(map(known.__getitem__, words)) for t, words in zip(texts, split, strict=True)]

    @cached_property
    def _spelled(self) -> list[bytes]:
        out = [p.replace(MARK, " ").encode() for p in self.pieces]
        for byte, i in self.byte_ids.items():
            out[i] = bytes([byte])
        return out

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self._spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


#: Characters of text that are encoded at once.
SLICE_CHARS = 1 << 20


def encode_pieces(docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "piece_ids",
                  check_col: str | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with the piece ids of the text.

    The ids are those that the SentencePiece library gives for the model. A
    null text has null ids, an empty one none. With ``check_col``, the ids are
    also decoded, and the column tells whether they spell the text again (true
    for null). Columns named like the new ones are replaced.
    """
    kept = [f for f in docs.schema if f.name not in (ids_col, check_col)]
    added = [T.StructField(ids_col, T.ArrayType(T.IntegerType()))]
    if check_col:
        added.append(T.StructField(check_col, T.BooleanType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, SLICE_CHARS):
                texts = part.column(text_col).to_pylist()
                packed = model.encode(texts)
                sizes = np.cumsum([0] + [len(p or b"") // 4 for p in packed])
                offsets = pa.array(sizes, pa.int32(), mask=np.array([p is None for p in packed] + [False]))
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(p or b"" for p in packed), np.int32)))
                out = part.select([f.name for f in kept]).append_column(ids_col, ids)
                if check_col:
                    out = out.append_column(check_col, pa.array([
                        t is None or model.decode(np.frombuffer(p, np.int32)) == t for t, p in zip(texts, packed, strict=True)]))
                yield out

    # A text column with the name of a new one is read before it is replaced.
    names = dict.fromkeys([*(f.name for f in kept), text_col])
    return docs.select(*names).mapInArrow(run, T.StructType([*kept, *added]))


def decode_pieces(encoded: DataFrame, model: PieceModel, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """All rows and columns with the text that the ids spell; null ids give a null text.

    A column named like ``text_col`` is replaced.
    """
    kept = [f for f in encoded.schema if f.name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                yield part.append_column(text_col, pa.array(
                    [model.decode(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else None
                     for v in part.column(ids_col)], pa.string()))

    return encoded.select(*[f.name for f in kept]).mapInArrow(run, T.StructType([*kept, T.StructField(text_col, T.StringType())]))
