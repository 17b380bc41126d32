"""Answers to arriving mail, and the features that a score rests on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlens.functions.text import combine_subject_body
from inboxlens.operators import tfidf as TF
from inboxlens.operators.contributions import LinearModel
from inboxlens.streaming import answers


def test_strongest_features_equal_a_full_ranking():
    rng = np.random.default_rng(5)
    # Rounded, so that many contributions are equal.
    model = LinearModel(rng.normal(size=60).round(1), rng.random(60).round(1))
    for size in (0, 1, 7, 60):
        features = np.sort(rng.choice(60, size, replace=False))
        values = rng.random(size).round(1)
        dense = np.zeros(60)
        dense[features] = values
        moved = model.coefficients * (dense - model.means)
        want = sorted(range(60), key=lambda j: (-abs(moved[j]), j))[:5]
        got, products = model.strongest(features, values, 5)
        assert got.tolist() == want and np.array_equal(products, moved[want])


def _tables(spark, source, folder, incoming):
    """A folder with the corpus of ``source`` and other submitted mail."""
    for name in ("mail_corpus", "stop_words"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    incoming.write.parquet(f"{folder}/incoming_mail.parquet")
    return str(folder)


def test_only_entries_in_the_vocabulary_reach_the_scoring_function(spark):
    mail = [(1, True, "hello", " ".join(f"word{i}" for i in range(500)))]
    mail = spark.createDataFrame(mail, "arrival_id long, consent boolean, subject string, body string")
    vocab = spark.createDataFrame([("hello", 0, 1.0), ("word7 word8", 1, 1.0)], "term string, term_index int, idf double")

    def entries(places, weights, structural):
        none = F.array().cast("array<string>").alias("top_features")
        return F.struct(F.size(places).cast("double").alias("probability"), none, F.lit(0).cast("long").alias("answered_ms"))

    assert answers.answer_arrivals(mail, entries, vocab, TF.TfidfSettings(), 0.5).first().probability == 2
