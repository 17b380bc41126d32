"""Answering submitted mail as it arrives: label, probability, reasons, or a refusal.

The saved vocabulary and model are small, so every task holds them and scores an email from
its own row alone.  An answer therefore doesn't depend on what else arrived, and reaches Spark's
file sink exactly once, with its log entry in the same row.
"""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.structural import FEATURES, feature_columns
from inboxlens.functions.text import combine_subject_body
from inboxlens.operators import assemble as AS
from inboxlens.operators import tfidf as TF
from inboxlens.operators.cleaning import with_clean_text
from inboxlens.operators.contributions import LinearModel
from inboxlens.plans.model import feature_names, fitted_baseline, linear_model
from inboxlens.sources.models import load_vocabulary
from inboxlens.sources.tables import table_path
from inboxlens.streaming.jobs import lasting_path
from inboxlens.streaming.runner import file_stream, run_append

ANSWER = ("arrival_id", "status_code", "label", "probability", "top_features", "disclaimer")
LOG = ("arrival_id", "answered_at", "latency_ms", "status_code", "label")
DISCLAIMER = "Advisory only."


def _scorer(model: LinearModel, names: list[str], top: int):
    """A function of an email's TF-IDF entries and structural features; null features are not scored."""

    def score(places, weights, structural) -> tuple[float, list[str]]:
        own = np.flatnonzero(structural)
        features = np.concatenate([own, np.asarray(places, np.int64) + AS.OFFSET])
        values = np.concatenate([structural[own], np.asarray(weights, float)])
        return model.probability(features, values), [names[i] for i in model.strongest(features, values, top)[0]]

    @F.pandas_udf("probability double, top_features array<string>, answered_ms long")
    def scored(places: pd.Series, weights: pd.Series, structural: pd.Series) -> pd.DataFrame:
        rows = [(None, None) if s is None else score(p, w, np.asarray(s, float)) for p, w, s in zip(places, weights, structural)]
        return pd.DataFrame(rows, columns=["probability", "top_features"]).assign(answered_ms=time.time_ns() // 1_000_000)

    return scored.asNondeterministic()


def answer_arrivals(stream: DataFrame, scored, vocab: DataFrame, settings: TF.TfidfSettings, threshold: float) -> DataFrame:
    """One row for each ``arrival_id``, with the columns of ``ANSWER`` and ``LOG``.

    Status 403: no consent, and the text is not looked at; 400: no text is left after cleaning;
    200: scored.  ``latency_ms`` runs from the start of the micro-batch.
    """
    agreed = F.coalesce("consent", F.lit(False))
    text = lambda name: F.when(agreed, F.col(name)).alias(name)
    rows = stream.select("arrival_id", agreed.alias("agreed"), text("subject"), text("body")).dropDuplicates(["arrival_id"])
    structural = dict(zip(FEATURES, feature_columns("subject", "body")))
    rows = rows.select(
        "arrival_id", "agreed", F.array(*(AS.as_float32(structural[name]) for name in FEATURES)).alias("structural"),
        combine_subject_body("subject", "body").alias("raw"),
    )
    status: Column = F.when(~F.col("agreed"), 403).when(F.length("clean_text") == 0, 400).otherwise(200)
    rows = with_clean_text(rows, "raw").select("arrival_id", "structural", "clean_text", status.alias("status_code"))
    # Only an email's few entries in the vocabulary reach the scoring function, not its terms.
    tf = TF.term_frequencies(rows, settings.stop_words, "arrival_id", carry=("status_code", "structural"), ngram_max=settings.ngram_max)
    rows, accepted = TF.with_tfidf(tf, vocab, settings.sublinear_tf), F.col("status_code") == 200
    scores = scored(F.col("tfidf.term_index"), F.col("tfidf.weight"), F.when(accepted, F.col("structural")))
    rows = rows.select("arrival_id", "status_code", scores.alias("s"))
    return rows.select(
        "arrival_id", "status_code",
        F.when(accepted, F.when(F.col("s.probability") >= threshold, "phishing").otherwise("legitimate")).alias("label"),
        "s.probability", "s.top_features", F.when(accepted, DISCLAIMER).alias("disclaimer"),
        F.timestamp_millis("s.answered_ms").alias("answered_at"),
        (F.col("s.answered_ms") - F.unix_millis(F.current_timestamp())).alias("latency_ms"),
    )


def classify_incoming(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 0.5, top: int = 5
) -> DataFrame:
    """Answers all submitted mail that has no answer yet, and returns every answer given so far.

    Uses the baseline saved for the corpus.  Answers and log are saved under ``out_dir``, by
    default in a lasting folder for this source; ``answer_log`` reads the log.  Neither holds
    any text of the mail but the names of the features.
    """
    baseline = fitted_baseline(spark, data_dir)
    vocab, settings = load_vocabulary(spark, baseline.vocab_path)
    names = [row.feature for row in feature_names(spark, vocab).orderBy("feature_index").collect()]
    scored = _scorer(linear_model(spark, baseline), names, top)
    source = table_path(data_dir, "incoming_mail")
    out = out_dir or lasting_path(spark, "classify_incoming", source)
    return run_append(answer_arrivals(file_stream(spark, source), scored, vocab, settings, threshold), out).select(*ANSWER)


def answer_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """When each arrival was answered, how long that took, and with what status and label."""
    return spark.read.parquet(f"{out_dir}/data").select(*LOG)
