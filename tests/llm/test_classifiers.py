"""Toxicity, quality and language models on made-up labelled texts, judged on texts they haven't seen."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkwell.llm import toxicity
from inkwell.llm.language import fit_language, identify_language, ngram_counts
from inkwell.llm.quality import describe, fit_quality, non_negative_fit, score_quality
from inkwell.llm.samples import crc_fold, labelled_texts
from inkwell.llm.toxicity import best_threshold, fit_toxicity, score_toxicity

ODD = [None, "", "   ", "!!!", "x", "word " * 60_000]
SCHEMA = "doc_id long, text string, lang string, toxic int, quality int"


def texts(rng, n, letters):
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """(docs, labels): insults made up for the test mark toxic texts; shouting and symbols mark bad ones."""
    rng = random.Random(2)
    rows = []
    for lang, letters in (("aa", "aeioubdg"), ("zz", "aeiouzkt")):
        for text in texts(rng, 300, letters):
            toxic, good = rng.random() < 0.3, rng.random() < 0.8
            words = text.split()
            for _ in range(3 * toxic):
                words.insert(rng.randrange(len(words)), rng.choice(["Blorf", "snarg" + rng.choice("aeiou")]))
            text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
            rows.append((len(rows), text, lang, int(toxic), int(good)))
    rows += [(len(rows) + i, t, None, None, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, SCHEMA).cache()
    return docs.select("doc_id", "text", "lang"), docs.select("doc_id", "toxic", "quality"), rows


def test_toxicity_on_unseen_texts(corpus):
    docs, labels, rows = corpus
    model = fit_toxicity(docs, labels.where(crc_fold("doc_id", 3) != 0))
    got = {r.doc_id: r for r in score_toxicity(docs, model).where(crc_fold("doc_id", 3) == 0).collect()}
    right = [(got[r[0]].toxicity >= 0.5) == r[3] for r in rows if r[0] in got and r[3] is not None]
    assert len(right) > 150 and np.mean(right) > 0.9
    # A text's neighbours in a batch don't change its score.
    some = [r[1] for r in rows if r[1] is not None and len(r[1]) < 2000][:150]
    together = model.scores(pa.array(some))
    assert together == pytest.approx([model.scores(pa.array([t]))[0] for t in some], abs=1e-5)
    assert together[::-1] == pytest.approx(model.scores(pa.array(some[::-1])), abs=1e-5)
    everything = score_toxicity(docs, model).collect()
    assert len(everything) == len(rows) and all(0 <= r.toxicity <= 1 and r.toxic is not None for r in everything)


def test_toxicity_is_learnt_from_every_labelled_text(spark, monkeypatch):
    """Toxic texts are all long here (with a made-up insult), and the texts are dealt over several tasks."""
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 60)
    monkeypatch.setattr(toxicity, "SCAN_IDS", 100)
    rng = random.Random(4)
    rows = [(i, (text + " ") * (60 if i % 3 == 0 else 1) + "snarg " * (i % 3 == 0), "aa", int(i % 3 == 0))
            for i, text in enumerate(texts(rng, 240, "aeioubdg"))]
    assert min(len(r[1]) for r in rows if r[3]) > 5000 and np.median([len(r[1]) for r in rows if r[3]]) > 20_000
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    calls, fit = [], toxicity._learn_together
    monkeypatch.setattr(toxicity, "_learn_together", lambda texts, *more: calls.append(texts.count()) or fit(texts, *more))
    model = fit_toxicity(docs.drop("toxic"), docs)
    held = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(5)) == 4).count()
    assert calls == [240 - held] * toxicity.ROUNDS
    again = fit_toxicity(docs.drop("toxic").repartition(5), docs)
    assert model.vector() == pytest.approx(again.vector(), abs=1e-6)


def test_quality_on_unseen_texts(corpus):
    docs, labels, rows = corpus
    model = fit_quality(docs, labels.where(crc_fold("doc_id", 3) != 0))
    got = {r.doc_id: r.quality_score for r in score_quality(docs, model).collect()}
    right = [(got[r[0]] >= 0.5) == r[4] for r in rows if r[4] is not None]
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values()) and np.mean(right) > 0.95


def test_language_on_unseen_texts(corpus):
    docs, _, rows = corpus
    model = fit_language(docs.where(crc_fold("doc_id", 3) != 1))
    got = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert np.mean([got[r[0]].lang_pred == r[2] for r in rows if r[2]]) > 0.97
    assert [got[r[0]].lang_pred for r in rows[-len(ODD):-2]] == ["und"] * 4
    assert got[rows[-1][0]].lang_pred in ("aa", "zz") and 0 < got[rows[-1][0]].lang_score <= 1
    assert (model.weights == 0).mean() > 0.1


def test_models_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", "aa"), (2, None, None)], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    one = spark.createDataFrame([(1, 1, 1)], "doc_id long, toxic int, quality int")
    for labels, want in ((none, 0.5), (one, 1.0)):
        for frame in (score_toxicity(docs, fit_toxicity(docs, labels)).select("toxicity"),
                      score_quality(docs, fit_quality(docs, labels)).select("quality_score")):
            assert [r[0] for r in frame.collect()] == pytest.approx([want] * 2, abs=1e-3)
    empty = docs.where("doc_id > 5")
    assert [r.lang_pred for r in identify_language(docs, fit_language(empty)).collect()] == ["und"] * 2
    assert identify_language(empty, fit_language(docs)).collect() == []


def test_extra_columns_with_the_same_names_are_replaced(spark):
    rows = [(1, "a b", "aa", "old", "old", "old", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic string, quality_score string, "
                                       "lang_pred string, label string")
    out = identify_language(score_quality(score_toxicity(docs, fit_toxicity(docs, docs.selectExpr("doc_id", "1 toxic"))),
                                          fit_quality(docs, docs.selectExpr("doc_id", "1 quality"))), fit_language(docs))
    row = out.collect()[0]
    assert (row.label, row.toxic, row.lang_pred) == ("x", True, "aa")
    assert row.quality_score == pytest.approx(1, abs=1e-3)


def test_sample_is_bounded_and_repeatable(corpus):
    docs, labels, _ = corpus
    first, sizes = labelled_texts(docs, labels, "toxic", 40)
    again, _ = labelled_texts(docs.repartition(7), labels.repartition(3), "toxic", 40)
    assert first.equals(again) and sum(sizes.values()) == 600
    assert set(first.column("label").to_pylist()) == {0, 1} and 40 < len(first) <= 160


def test_ngrams_are_counted_one_by_one():
    counts = ngram_counts("Ab, 1 é")
    assert counts.sum() == sum(len(" ab é ") - k + 1 for k in (1, 2, 3, 4))
    assert (ngram_counts("ab é") == counts).all() and ngram_counts("12 !") is None


def test_describe_sees_repetition_and_form():
    rows = describe(pa.array(["a b c d", "a a a a", None]))
    assert rows[1, -6] == 0.75 and rows[0, -6] == 0 and rows[1, -5] == 0.25 and rows[2, -2] == 1


def test_risk_needs_no_bad_labels():
    rng = np.random.default_rng(0)
    good = rng.normal(2, 1, (800, 3))
    bad = rng.normal(-2, 1, (300, 3))
    mixed = np.concatenate([rng.normal(2, 1, (700, 3)), bad])
    one = lambda x: np.c_[x, np.ones(len(x))]
    weights = non_negative_fit(one(good), one(mixed), 0.7)
    assert (one(good) @ weights).mean() > 0 and np.median(one(good) @ weights) > one(bad).dot(weights).max()


def test_best_threshold_lies_in_the_gap():
    scores, labels = np.array([0.9, 0.8, 0.3, 0.1]), np.array([1, 1, 0, 0])
    assert best_threshold(scores, labels, np.ones(4)) == 0.5
    assert best_threshold(scores / 2, labels, np.ones(4)) == pytest.approx(0.275)
    assert best_threshold(scores, np.zeros(4), np.ones(4)) == 0.5
