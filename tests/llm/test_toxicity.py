"""The factorization machine: pairs of words, held-out accuracy, odd rows."""

import random

import numpy as np
import pytest
from data_folders import data_dir
from odd_documents import no_docs, odd_docs, passage

from strata.llm.toxicity import ToxicityModel, distinct_words, document_toxicity, fit_machine, learn_toxicity, score_toxicity, word_buckets


def rows_of(texts):
    return [np.array([word_buckets(w) for w in distinct_words(x)], np.int32).reshape(-1, len(word_buckets(""))) for x in texts]


def odds(model, texts):
    found = rows_of(texts)
    words = np.concatenate([model.parameters[x].sum(1) for x in found])
    return model.log_odds(words, np.repeat(np.arange(len(texts)), [len(x) for x in found]), len(texts))


def test_odds_are_those_of_all_pairs():
    rnd = np.random.default_rng(3)
    model = ToxicityModel(0.3, rnd.normal(size=(1 << 18, 4)))
    for text in ("one", "one two", "One two three three four", ""):
        words = [model.parameters[word_buckets(w)].sum(0) for w in distinct_words(text)]
        pairs = sum(float(a[1:] @ b[1:]) for i, a in enumerate(words) for b in words[:i])
        want = 0.3 + sum(w[0] for w in words) + pairs / max(len(words), 1)
        assert odds(model, [text])[0] == pytest.approx(want)


def test_pairs_of_harmless_words_are_learnt():
    # Made-up texts: of two marker words, a toxic text holds both or neither, so neither tells anything alone.
    rnd = random.Random(1)
    texts, toxic = [], []
    for _ in range(3000):
        marks = [w for w in ("zorbo", "quimp") if rnd.random() < 0.5]
        texts.append(" ".join(rnd.sample("ab cd ef gh ij kl mn op".split(), 2) + marks))
        toxic.append(float(len(marks) != 1))
    model = fit_machine(rows_of(texts[:2000]), np.array(toxic[:2000]), passes=30)
    right = (odds(model, texts[2000:]) >= 0) == (np.array(toxic[2000:]) > 0)
    assert right.mean() > 0.95


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scores = document_toxicity(spark, folder)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    found = scores.join(labels, "doc_id").where("held_out").select("toxic", "score", "predicted").toPandas()
    bad, good = found[found.toxic == 1], found[found.toxic == 0]
    assert (bad.score.to_numpy()[:, None] > good.score.to_numpy()).mean() > 0.97
    assert (bad.predicted == 1).mean() > 0.8 and (good.predicted == 0).mean() > 0.99


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(12, None), (None, 1), (99, 7)], "doc_id long, toxic int")
    docs = odd_docs.withColumnRenamed("kept", "Score")
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    assert scored.count() == odd_docs.count() and scored.columns.count("score") == 1
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert len({r.score for r in scored.where("coalesce(text, '') in ('', '?!')").collect()}) == 1
    assert score_toxicity(no_docs, learn_toxicity(no_docs, labels)).count() == 0
    assert score_toxicity(odd_docs, learn_toxicity(odd_docs, labels.limit(0))).count() == odd_docs.count()
