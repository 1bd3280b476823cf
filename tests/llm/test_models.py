"""Boosted trees, calibration, and held-out accuracy of the two document classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import quality, toxicity
from adpulse.llm.boosting import fit_boosted_trees, fit_isotonic
from adpulse.sources.tables import read_table
from tests.conftest import data_root


def test_trees_learn_an_interaction_and_survive_one_label():
    x = np.random.default_rng(1).random((2000, 3))
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)
    model = fit_boosted_trees(x, y)
    assert ((model.probability(x) > 0.5) == y).mean() > 0.97
    assert np.allclose(fit_boosted_trees(np.zeros((0, 3)), np.zeros(0)).probability(x), 0.5)
    assert (fit_boosted_trees(x, np.ones(len(x))).probability(x) > 0.9).all()


def test_isotonic_map_never_falls():
    rng = np.random.default_rng(2)
    score = rng.random(500)
    at, share = fit_isotonic(score, rng.random(500) < score)
    assert (np.diff(at) >= 0).all() and (np.diff(share) >= 0).all() and 0 <= share.min() and share.max() <= 1


@pytest.mark.parametrize(("score", "label"), [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_held_out_accuracy(spark, score, label):
    folder = f"{data_root()}/sf0.01"
    labels = read_table(spark, folder, "labels")
    scored = score(read_table(spark, folder, "documents"), labels).where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    rows = scored.select("predicted", label).collect()
    assert len(rows) > 30
    assert sum(r[0] == r[1] for r in rows) / len(rows) > 0.9


def test_odd_texts_are_scored(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 30_000), (3, "word " * 30_000), (None, "a b c")], "doc_id long, text string")
    docs = docs.withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    for scored in (quality.score_quality(docs, labels), toxicity.score_toxicity(docs, labels)):
        rows = scored.collect()
        assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_spelled_out_words_take_linear_time():
    score = toxicity.word_scorer(toxicity.INSULTS)
    for text in ("a b c d " + "_" * 5000 + "é", "_ . " * 20_000 + "ab", "a_" * 50_000, "i d i o t"):
        toxicity.toxicity_features(text, score)
    assert toxicity.toxicity_features("you i d i o t !", score)[0] == 1
