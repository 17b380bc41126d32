"""Physical-plan checks and whole-job checks at the smallest scale."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from inboxlens.operators import assemble as AS
from inboxlens.plans import tfidf as PT


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_crosses_into_python_once(spark, sf001):
    from inboxlens.plans import cleaning

    plan = _plan(cleaning.dedup_keep_first(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_vocabulary_join_is_broadcast(spark, sf001):
    fb = PT.build_features(spark, sf001)
    fb.weights.explain("formatted")
    plan = _plan(fb.weights)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_one_very_long_body_removes_no_feature_from_the_fit(spark):
    rows = [(k, 0.001 * (k % 97), 5_000_000 if k == 7 else 300 + k % 11) for k in range(500)]
    base = spark.createDataFrame(rows, "email_id long, digit_ratio double, body_char_len long")
    feats = base.selectExpr("*", *(f"{k % 3} * digit_ratio * 0 + hash(email_id, {k}) % 5 as {f}" for k, f in enumerate(AS.FEATURES) if f not in base.columns and f != "num_urls"), "cast(body_char_len as long) as num_urls")
    basis = np.array(AS.structural_basis(feats))
    assert basis.shape == (18, 17)  # num_urls repeats body_char_len, and nothing else is dropped
    assert np.allclose(basis.T @ basis, np.eye(17), atol=1e-9)
    assert np.square(basis[AS.FEATURES.index("digit_ratio")]).sum() > 0.999


def test_transform_uses_the_saved_vocabulary(spark, sf0001, monkeypatch):
    saved = {(r.term, r.term_index) for r in PT.tfidf_vocabulary(spark, sf0001).collect()}
    monkeypatch.setattr(PT, "build_features", None)  # a second fit would fail
    used = {r.term_index for r in PT.tfidf_transform(spark, sf0001).select("term_index").distinct().collect()}
    assert used and used <= {index for _, index in saved}
