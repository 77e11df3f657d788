"""Removal of repeated passages against a count of all windows."""

import random
import re
from collections import Counter

import pytest

from inkwell.llm.repeats import remove_repeats


def slow_removal(texts, size):
    """The kept words of each text: those in no window that occurs twice."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    kept = []
    for words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if seen[tuple(words[i:i + size])] > 1:
                gone.update(range(i, i + size))
        kept.append([w for i, w in enumerate(words) if i not in gone])
    return kept


def corpus(size, seed):
    """Made-up texts that share passages of about ``size`` words, with edits, repeats within a text and odd spaces."""
    rng = random.Random(seed)
    say = lambda n, k=300: [f"w{rng.randrange(k)}é" for _ in range(n)]
    passages = [say(n) for n in (size - 1, size, size + 1, 2 * size, 5 * size)]
    texts = [None, "", "  \n", "word " * (size - 1), "word " * (3 * size), "a b c " * size]
    for _ in range(60):
        words = say(rng.randrange(3 * size))
        for _ in range(rng.randrange(3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edit"
            words += passage[rng.choice([0, 0, 3]):] + say(rng.randrange(4))
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t ", "\v"]) for w in words))
    return [*texts, " ".join(say(40000, 10 ** 6)), texts[-1]]


@pytest.mark.parametrize("size", [35, 6])
def test_exactly_the_repeated_windows_go(spark, size):
    texts = corpus(size, size)
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_removed int").repartition(5)
    got = {r.doc_id: r for r in remove_repeats(docs, window_words=size).collect()}
    want = slow_removal(texts, size)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        total = len((text or "").split())
        assert (got[i].text or "").split() == want[i], i
        assert (got[i].n_words, got[i].n_removed, got[i].row) == (total, total - len(want[i]), "kept")
        if total == len(want[i]):
            assert got[i].text == text
    assert sum(r.n_removed for r in got.values()) > 20 * size


def test_shared_ids_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).collect() == []
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(1, a), (1, b), (None, b), (None, "short"), (2, a + " tail")]
    got = remove_repeats(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.text.strip(), r.n_removed) for r in got) == [
        (0, "", 40), (0, "short", 0), (1, "", 40), (1, "", 40), (2, "tail", 40)]
