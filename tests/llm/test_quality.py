"""The quality score on labelled texts it has not seen."""

import random

import numpy as np
from pyspark.sql import functions as F

from hourglass.llm.quality import FEATURES, RIDGE, expand, fit, score_quality
from tests.llm.samples import words


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(400):
        text, good = words(rng, rng.randrange(5, 80)), i % 4 != 0
        docs.append((i, " ".join(text) if good else rng.choice([" | ".join(text), "!! ".join(text).upper(), " ".join([text[0]] * 40)]), 0.0))
        labels.append((i, int(good)))
    docs += [(900, None, 0.0), (901, "", 0.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score double")
    labels = spark.createDataFrame([*labels, (None, 1), (900, None)], "doc_id long, quality int")
    got = score_quality(docs, labels)
    unseen = got.filter("held_out").join(labels, "doc_id")
    assert unseen.count() > 50
    assert unseen.filter(F.col("predicted") == F.col("quality")).count() / unseen.count() > 0.95
    assert got.filter("score between 0 and 1").count() == 402
    assert score_quality(docs, labels.limit(0)).filter("predicted = 1").count() == 402


def test_the_fit_counts_every_pair_of_labelled_documents(spark):
    rng = np.random.default_rng(3)
    good = rng.random(700) < 0.7
    features = rng.normal(size=(700, len(FEATURES))) + 0.4 * good[:, None] * np.arange(len(FEATURES)) / 5
    rows = [(list(map(float, x)), int(g)) for x, g in zip(features, good)]
    model = fit(spark.createDataFrame(rows, "features array<double>, quality int").repartition(3))
    x = expand((features - model.center) / model.scale)
    difference = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    lost = 1 / (1 + np.exp(difference @ model.weights))
    # At the least loss over all pairs its slope is zero.
    assert np.abs(difference.T @ lost / len(difference) - RIDGE * model.weights).max() < 5e-4
    assert abs((x @ model.weights >= model.cut).sum() - good.sum()) <= 1
