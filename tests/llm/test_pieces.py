"""Piece ids against the SentencePiece library, a search of all splits, and round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from inkwell.llm.pieces import MARK, PieceModel, RecentWords, decode_pieces, encode_pieces

ODD = [None, "", " ", "  a  b  ", "a\n b\n\n c", "\t\tx", "é ñ 漢字 🙂", "</s> <s> <0x0A>", "a" * 70, "hahahahahaha", "①ﬁ",
       "    deep code(x);\r\n        return", "0000000000", "the-the...--==!!", "word after word " * 40_000]


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_ids_equal_the_library_and_round_trip(spark, model_file):
    rng = random.Random(3)
    texts = ODD + [" ".join("".join(rng.choices("aabcdehinorsté.-1(", k=rng.randint(1, 14))) for _ in range(200)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    model = PieceModel.load(model_file)
    got = decode_pieces(encode_pieces(docs, model), model).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [r.decoded for r in got] == texts
    assert [r.piece_ids for r in got] == [None if t is None else library.encode(t) for t in texts]
    assert encode_pieces(docs.where("doc_id < 0"), model).collect() == []
    checked = encode_pieces(docs.union(spark.createDataFrame([(-1, f"holds the mark {MARK} itself", "")], docs.schema)), model,
                            ids_col="decoded", check_col="whole").orderBy("doc_id").collect()
    assert [r.whole for r in checked] == [False] + [True] * len(texts)
    assert [r.decoded for r in checked[1:]] == [r.piece_ids for r in got]


def test_cached_words_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr("inkwell.llm.pieces.CACHED_BYTES", 100_000)
    recent = RecentWords()
    for i in range(100):
        recent.keep({f"{i} {j}" + "x" * j: b"1234" for j in range(50)} | {"often": b"5678"})
        assert recent.known({"often", "never"}) == {"often": b"5678"}
        assert sum(len(w) + len(v) for half in (recent.new, recent.old) for w, v in half.items()) < 100_000


def test_highest_score_equals_a_search_of_all_splits():
    rng = random.Random(6)
    pieces = sorted({"".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(14)} | {"a", "b", MARK, MARK + "a"})
    scores = [-rng.random() * 9 for _ in pieces]
    model = PieceModel(pieces, scores, {}, set(), merges=False)

    def best(word):
        return max((scores[i] + best(word[len(p):]) for i, p in enumerate(pieces) if word.startswith(p)), default=-1e9) if word else 0
    words = [MARK + "".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(200)]
    for word, packed in model.encode_words(words).items():
        ids = np.frombuffer(packed, np.int32)
        assert "".join(pieces[i] for i in ids) == word
        assert sum(scores[i] for i in ids) == pytest.approx(best(word))
