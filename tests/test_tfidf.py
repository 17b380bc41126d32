"""TF-IDF operators: a worked example, and whole-table checks against a Python model."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import tfidf as TF
from inboxlens.plans import tfidf as PT

WORKED = ["bank bank the alert", "bank alert", "bank note", "a"]


def test_worked_example(spark):
    docs = spark.createDataFrame([(i + 1, t) for i, t in enumerate(WORKED)], "email_id long, clean_text string")
    s = TF.TfidfSettings(min_df=2, max_df=0.9, stop_words=["the"])
    tf = TF.term_frequencies(docs, s.stop_words)
    vocab = TF.fit_vocabulary(TF.document_frequencies(tf), 4, s)
    v = {r.term: r for r in vocab.collect()}
    assert [v[t].term_index for t in ("alert", "bank", "bank alert")] == [0, 1, 2]
    assert set(v) == {"alert", "bank", "bank alert"}
    assert v["alert"].idf == pytest.approx(1.510826, abs=1e-6)
    assert v["bank"].idf == pytest.approx(1.223144, abs=1e-6)
    w = {(r.email_id, r.term_index): r.weight for r in TF.tfidf_weights(tf, vocab).collect()}
    assert w[(1, 1)] == pytest.approx(0.695986, abs=1e-6)
    assert w[(1, 0)] == pytest.approx(0.507742, abs=1e-6)
    assert w[(2, 0)] == pytest.approx(0.613667, abs=1e-6)
    assert w[(3, 1)] == pytest.approx(1.0)
    assert not [k for k in w if k[0] == 4]


def test_bounds_cross_raises(spark):
    docs = spark.createDataFrame([(1, "aa bb")], "email_id long, clean_text string")
    tf = TF.term_frequencies(docs, [])
    with pytest.raises(ValueError):
        TF.fit_vocabulary(TF.document_frequencies(tf), 1, TF.TfidfSettings())


def test_terms_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("x the aa bb the aa",), ("",), ("zz",)], "t string")
    got = [r[0] for r in df.select(TF.terms("t", ["the"])).collect()]
    assert got == [["aa", "bb", "aa", "aa bb", "bb aa"], [], ["zz"]]


def _py_terms(text, stop):
    import re

    toks = [t for t in re.findall(r"\w\w+", text.lower()) if t not in stop]
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def test_vocabulary_and_weights_whole_table(spark, sf001):
    fb = PT.build_features(spark, sf001)
    surv = fb.survivors.select("email_id", "clean_text").toPandas()
    stop = set(fb.settings.stop_words)
    counts = {r.email_id: Counter(_py_terms(r.clean_text, stop)) for r in surv.itertuples()}
    n = len(counts)
    df = Counter()
    tot = Counter()
    for c in counts.values():
        for t, k in c.items():
            df[t] += 1
            tot[t] += k
    kept = [t for t in df if 5 <= df[t] <= 0.9 * n]
    kept.sort(key=lambda t: (-tot[t], t))
    kept = sorted(kept[:5000])
    index = {t: i for i, t in enumerate(kept)}
    vocab = {r.term: (r.term_index, r.df, r.total_tf, r.idf) for r in fb.vocab.collect()}
    assert len(vocab) == len(kept)
    for t, i in index.items():
        assert vocab[t][:3] == (i, df[t], tot[t])
        assert vocab[t][3] == pytest.approx(math.log((1 + n) / (1 + df[t])) + 1, rel=1e-12)
    got = {(r.email_id, r.term_index): r.weight for r in fb.weights.collect()}
    want = {}
    for e, c in counts.items():
        raw = {index[t]: (1 + math.log(k)) * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items() if t in index}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for i, v in raw.items():
            want[(e, i)] = v / norm
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_terms_are_weighted_where_their_email_lies(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (2, None), (3, "the"), (4, "bb cc")], "email_id long, clean_text string")
    tf = TF.term_frequencies(docs, ["the"])
    assert {r.email_id: {t.term: t.tf for t in r.terms} for r in tf.collect()} == {
        1: {"aa": 2, "bb": 1, "aa bb": 1, "bb aa": 1}, 2: {}, 3: {}, 4: {"bb": 1, "cc": 1, "bb cc": 1}}
    vocab = spark.createDataFrame([("aa", 0, 1.0), ("bb", 1, 1.0)], "term string, term_index int, idf double")
    weights = TF.tfidf_weights(tf, vocab)
    assert sorted((r.email_id, r.term_index) for r in weights.collect()) == [(1, 0), (1, 1), (4, 1)]
    assert "hashpartitioning" not in weights._jdf.queryExecution().executedPlan().toString()


def test_document_frequencies_count_stored_texts(spark, sf0001):
    plan = PT.document_frequencies(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # by term; the texts were grouped and stored before


def test_document_frequencies_are_summed_by_batch(spark):
    texts = [(i, i % 2, "aa bb aa" if i % 3 else f"aa w{i}") for i in range(60)] + [(60, None, None), (61, None, "aa")]
    tf = TF.term_frequencies(spark.createDataFrame(texts, "email_id long, part int, clean_text string"), [], carry=("part",))
    want = {}
    for _, part, text in texts:
        for term, often in Counter(_py_terms(text or "", ())).items():
            df, total = want.get((part, term), (0, 0))
            want[part, term] = df + 1, total + often
    found = TF.document_frequencies(tf, by=("part",))
    assert {(r.part, r.term): (r.df, r.total_tf) for r in found.collect()} == want
    plan = TF.document_frequencies(tf)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("Exchange")[1]  # no map task holds all its documents' terms


def test_terms_are_counted_once(spark, sf0001):
    plan = PT.term_frequencies(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
