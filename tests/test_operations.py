"""Scoring-log and corpus analytics jobs against DuckDB SQL and exact computations."""

import pytest
from pyspark.sql import functions as F

from inboxlens.plans import corpus as PC
from inboxlens.plans import operations as PO
from tests.oracle import assert_same, duck

CASES = [
    ("score_log_rollup", PO.score_log_rollup, PO.SCORE_LOG_ROLLUP_SQL, ["day", "model_version"]),
    ("model_version_summary", PO.model_version_summary, PO.MODEL_VERSION_SUMMARY_SQL, ["model_version"]),
    ("score_drift_daily", PO.score_drift_daily, PO.SCORE_DRIFT_DAILY_SQL, ["day", "model_version"]),
    ("served_calibration", PO.served_calibration, PO.SERVED_CALIBRATION_SQL, ["model_version", "band"]),
    ("threshold_costs", PO.threshold_costs, PO.THRESHOLD_COSTS_SQL, ["model_version", "threshold"]),
    ("sender_domain_drift", PC.sender_domain_drift, PC.SENDER_DOMAIN_DRIFT_SQL, ["week_start", "domain"]),
    ("label_rate_by_segment", PC.label_rate_by_segment, PC.LABEL_RATE_BY_SEGMENT_SQL, ["segment"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, request, folder, name, job, sql, key):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(sql, d), key, tol=1e-9)


def _rank_ok(value, values, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    exact = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return value in values and any(abs(r - exact) <= tol * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latency_percentiles(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = PO.latency_percentiles(spark, d).toPandas()
    raw = duck("SELECT DISTINCT * FROM score_log", d)
    raw["day"] = raw.logged_at.dt.tz_convert("UTC").dt.date
    for r in got.itertuples():
        day = raw[raw.day == r.day]
        assert r.requests == len(day)
        lat = [int(x) for x in day.latency_ms.dropna()]
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            if not lat:
                assert v != v or v is None
            else:
                assert _rank_ok(int(v), lat, q)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_senders(spark, request, folder):
    from inboxlens.operators.senders import sender_address

    d = request.getfixturevalue(folder)
    got = {r.day: (r.emails, r.distinct_senders) for r in PC.approx_distinct_senders(spark, d).collect()}
    m = spark.read.parquet(f"{d}/mail_corpus.parquet")
    from inboxlens.functions.timeparts import utc_day

    exact = m.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(sender_address("sender")).alias("s"))
    for r in exact.collect():
        e, s = got[r.day]
        assert e == r.n
        assert abs(s - r.s) <= 0.05 * r.s


def test_top_duplicate_texts_brute_force(spark, sf001):
    from inboxlens.operators.senders import sender_address
    from inboxlens.plans.common import cleaned, corpus

    got = PC.top_duplicate_texts(spark, sf001).collect()
    rows = cleaned(corpus(spark, sf001), extra=("sender",)).select(
        "email_id", "label", "clean_text", sender_address("sender").alias("a")).toPandas()
    rows = rows[rows.clean_text.str.len() > 0]
    stats = []
    for text, g in rows.groupby("clean_text"):
        stats.append((len(g), g.a.dropna().nunique(), int((g.label == 1).sum()), int(g.email_id.min())))
    stats.sort(key=lambda t: (-t[0], t[3]))
    want = [(i + 1, s[3], s[0], s[1], s[2]) for i, s in enumerate(stats[:20])]
    assert [(r["rank"], r.first_email_id, r.copies, r.senders, r.phishing) for r in got] == want


def test_duplicate_templates_brute_force(spark, odd):
    import hashlib
    import re

    from inboxlens.operators.senders import sender_address
    from inboxlens.plans.common import cleaned, corpus

    got = {r.template_key: r for r in PC.duplicate_templates(spark, odd).collect()}
    rows = cleaned(corpus(spark, odd), extra=("sender",)).select(
        "email_id", "label", "clean_text", sender_address("sender").alias("a")).toPandas()
    rows = rows[rows.clean_text.str.len() > 0]
    rows["t"] = rows.clean_text.map(lambda s: re.sub("[0-9]+", "0", s))
    want = {}
    for t, g in rows.groupby("t"):
        if g.clean_text.nunique() < 2:
            continue
        key = hashlib.sha256(t.encode()).hexdigest()
        want[key] = (len(g), g.clean_text.nunique(), g.a.dropna().nunique(), int((g.label == 1).sum()),
                     int((g.label == 0).sum()), int(g.label.isna().sum()), int(g.email_id.min()), t[:160])
    assert want, "the odd tables hold template copies"
    assert {k: (r.emails, r.distinct_texts, r.senders, r.phishing, r.legitimate, r.unlabeled,
                r.first_email_id, r.sample) for k, r in got.items()} == want
