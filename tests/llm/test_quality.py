import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm import quality
from tests.llm.helpers import by_id, documents, with_clashing_columns


def text(good, rng):
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
    return " ".join(words) + "." if good else " ".join([words[0]] * len(words) if rng.random() < 0.5 else [w + "&&" for w in words])


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    good = [rng.random() < 0.7 for _ in range(600)]
    docs = documents(spark, [text(g, rng) for g in good])
    return docs, spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(9999, 1), (5, None)], "doc_id long, quality int")


def test_held_out_accuracy(labelled):
    docs, labels = labelled
    docs = with_clashing_columns(docs, "quality", "m", "_id")
    model = quality.train_quality_model(docs, labels.filter("doc_id % 3 != 0 or doc_id is null"))
    scores = by_id(docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")))
    held_out = [(r.quality, scores[r.doc_id].score) for r in labels.dropna().collect() if r.doc_id % 3 == 0 and r.doc_id < 600]
    assert np.mean([(score >= 0.5) == bool(label) for label, score in held_out]) > 0.95


def test_pairs_learn_what_single_measurements_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(x[:3000], y[:3000], passes=60, pairs=1)
    assert model.pairs == [(0, 1)]
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_odd_texts_and_no_labels(spark, labelled):
    docs, labels = labelled
    model = quality.train_quality_model(docs, labels.limit(0))
    odd = documents(spark, [None, "", "x" * 300_000, "퟿ "])
    rows = by_id(odd.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")))
    assert [rows[i].score for i in range(4)] == [0.5] * 4
    assert quality.measure(None) == quality.measure("")
