"""Benchmark items planted in made-up texts are found; other texts aren't."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from inkwell.llm.contamination import _codes, _words, common_words, find_common_words, find_contamination


def test_common_subsequence_matches_the_table_method():
    rng = random.Random(4)
    for _ in range(60):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert common_words(np.array(a), np.array(b)) == row[-1]


def test_planted_items_are_found(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)] + ["the", "of", "and"] * 900
    say = lambda n: rng.choices(vocabulary, k=n)
    items = [say(n) for n in [8, 15, 30, 60, 90, 200] * 5]
    bench = [(i, " ".join(w[:-4]) + ".\n" + " ".join(w[-4:]) + ".") for i, w in enumerate(items)]
    bench += [(100, None), (101, ""), (102, "the of"), (None, "some words without an id here"), bench[3]]
    docs, want = [], set()
    for d in range(400):
        words = say(rng.choice([0, 5, 100, 900]))
        if d % 8 == 0:
            i = rng.randrange(len(items))
            copy = [w.upper() if rng.random() < 0.3 else w for w in items[i]]
            if d % 16 == 0 and len(copy) > 20:  # a paraphrase: a third of the words differ, the answer stays
                for j in rng.sample(range(len(copy) - 4), len(copy) // 3):
                    copy[j] = rng.choice(vocabulary)
            words = words[:40] + copy + words[40:]
            want.add((d, i))
        docs.append((d, ", ".join(words), "other"))
    docs += [(1000, None, ""), (None, "x", ""), (1001, "word " * 50_000, ""), docs[8]]
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string, share string"),
                             spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert any(r.paraphrase for r in got) and all(0.5 <= r.share <= 1 for r in got)


def test_no_documents_or_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_contamination(docs, items.where("item_id > 1")).collect() == []
    assert find_contamination(docs.where("doc_id > 1"), items).collect() == []


def made_up_words(seed):
    """A function that says made-up words, a good third of them common."""
    rng = random.Random(seed)
    rare, common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(8000)], ["the", "of", "and", "to", "in"]
    return rng, lambda n: [rng.choice(common if rng.random() < 0.35 else rare) for _ in range(n)]


def pairs(spark, docs, items):
    found = find_contamination(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string"),
                               spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_an_item_in_many_documents_is_found_in_all(spark):
    rng, say = made_up_words(3)
    items = [say(n) for n in (16, 20, 24)]
    docs = [say(60) + (items[d % 3] if d % 2 else []) + say(60) for d in range(600)]
    assert pairs(spark, docs, [" ".join(w) for w in items]) == {(d, d % 3) for d in range(1, 600, 2)}


def test_half_of_an_item_and_its_answer_or_a_short_item_is_enough(spark):
    rng, say = made_up_words(5)
    items = [say(n) + ["quux" + "abcdefgh"[i % 8] * 3, "zyx" + "abcdefgh"[i // 8] * 3] for i, n in enumerate([28, 38, 48, 3] * 10)]
    docs = []
    for words in items:
        copy = list(words)
        if len(words) > 5:
            for j in rng.sample(range(len(words) - 2), len(words) // 2):
                copy[j] = "".join(rng.choices("stuvw", k=7))
        docs.append(say(200) + copy + say(200))
    assert pairs(spark, docs, [" ".join(w[:-2]) + ". " + " ".join(w[-2:]) for w in items]) == {(i, i) for i in range(len(items))}


def test_paraphrases_of_items_without_a_telling_answer(spark):
    rng, say = made_up_words(7)
    items = [say(30) for _ in range(20)]
    docs = []
    for words in items:
        copy = list(words)
        for j in rng.sample(range(30), 10):
            copy[j] = "".join(rng.choices("stuvw", k=7))
        docs.append(say(200) + copy + say(200))
    texts = [" ".join(w) + (". Of the." if i % 2 else "?") for i, w in enumerate(items)]
    assert pairs(spark, docs, texts) == {(i, i) for i in range(len(items))}


def test_short_items_and_items_of_common_words_are_found_as_copies(spark):
    rng, say = made_up_words(9)
    sayings = ["in the of and to the and", "to in to and the of", "qab zyx", "vut wut xut yut", "the of", "stu"]
    docs = [say(150) + (sayings[d % 6].upper().split() if d % 7 else []) + say(150) for d in range(300)]
    words = [" ".join(d).lower() for d in docs]
    want = {(d, i) for d, text in enumerate(words) for i in range(4) if f" {sayings[i]} " in f" {text} "}
    assert len(want) > 100 and pairs(spark, docs, sayings) == want


def test_common_words_are_counted_over_all_texts(spark):
    """Made-up words just above and just below the share that makes a word common are told apart exactly."""
    rng = random.Random(6)
    near = [f"near{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    rare = ["".join(rng.choices("klmnopqrst", k=7)) for _ in range(20_000)]
    docs = [[rng.choice(near) if rng.random() < len(near) / 400 else rng.choice(rare) for _ in range(1500)] for _ in range(400)]
    docs += [docs[0]] * 300  # copies count once
    runs = {run for words in docs for run in zip(words, words[1:], words[2:], strict=False)}
    opens, closes = Counter(r[0] for r in runs), Counter(r[2] for r in runs)
    want = {w for w in near if min(opens[w], closes[w]) > len(runs) / 400}
    assert 10 < len(want) < 54
    frame = spark.createDataFrame([(" ".join(w),) for w in docs], "text string").repartition(6)
    codes = {w: int(_codes(_words(pa.array([w]))[1])[0]) for w in near}
    assert set(find_common_words(frame).tolist()) == {codes[w] for w in want}
