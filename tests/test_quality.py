"""Profiling jobs against DuckDB SQL, and the validation gates on built inputs."""

import json
import os

import pytest
from inboxlens.plans import quality as PQ
from inboxlens.plans import stages
from tests.oracle import assert_same, duck

CASES = [
    ("label_counts", PQ.label_counts, PQ.LABEL_COUNTS_SQL, ["label"]),
    ("label_domain_check", PQ.label_domain_check, PQ.LABEL_DOMAIN_CHECK_SQL, ["label"]),
    ("positive_pct", PQ.positive_pct, PQ.POSITIVE_PCT_SQL, None),
    ("duplicate_rows", PQ.duplicate_rows, PQ.DUPLICATE_ROWS_SQL, None),
    ("duplicate_bodies", PQ.duplicate_bodies, PQ.DUPLICATE_BODIES_SQL, None),
    ("empty_bodies", PQ.empty_bodies, PQ.EMPTY_BODIES_SQL, None),
    ("body_length_stats", PQ.body_length_stats, PQ.BODY_LENGTH_STATS_SQL, None),
    ("label_rate_by_flag", PQ.label_rate_by_flag, PQ.LABEL_RATE_BY_FLAG_SQL, ["urls"]),
    ("missing_per_column", PQ.missing_per_column, PQ.MISSING_PER_COLUMN_SQL, ["column"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, request, folder, name, job, sql, key):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(sql, d), key)


def test_table_shape(spark, sf001):
    r = PQ.table_shape(spark, sf001).first()
    assert r.n_rows == 1000 and r.n_cols == 10 and r.columns[0] == "message_id"


def test_validate_stage_writes_report(spark, sf001, tmp_path):
    out = str(tmp_path / "v")
    rep = stages.validate_stage(spark, sf001, out).first()
    assert rep.n_rows == 1000 and rep.n_cols == 10
    assert rep.duplicate_rows == duck(PQ.DUPLICATE_ROWS_SQL, sf001).iloc[0, 0]
    assert spark.read.parquet(f"{out}/validated").count() == 1000
    files = [f for f in os.listdir(f"{out}/quality_report") if f.endswith(".json")]
    rec = json.loads(open(f"{out}/quality_report/{files[0]}").read())
    assert set(rec) >= {"n_rows", "label_counts", "body_char_len", "label_rate_by_url_flag"}


def test_label_conflicts_brute_force(spark, sf001):
    from inboxlens.plans import cleaning
    from inboxlens.plans.common import cleaned, corpus

    got = sorted(tuple(r) for r in cleaning.label_conflicts(spark, sf001).collect())
    rows = cleaned(corpus(spark, sf001)).select("email_id", "label", "clean_text").toPandas()
    rows = rows[rows.clean_text.str.len() > 0]
    want = []
    for _, g in rows.groupby("clean_text"):
        p, l = int((g.label == 1).sum()), int((g.label == 0).sum())
        if p and l:
            want.append((int(g.email_id.min()), len(g), p, l))
    assert got == sorted(want)


def test_funnel_and_keep_first_summary_brute_force(spark, odd):
    from inboxlens.plans import cleaning
    from inboxlens.plans.common import cleaned, corpus

    rows = cleaned(corpus(spark, odd)).select("email_id", "label", "clean_text").toPandas()
    rows = rows.sort_values("email_id")
    empty = rows.clean_text.str.len() == 0
    kept = rows[~empty]
    firsts = kept.groupby("clean_text", sort=False).first()
    funnel = cleaning.cleaning_funnel(spark, odd).first()
    assert funnel.input_rows == len(rows)
    assert funnel.dropped_empty == int(empty.sum())
    assert funnel.dropped_duplicate == len(kept) - len(firsts)
    assert funnel.final_rows == len(firsts)
    want = {}
    for text, g in kept.groupby("clean_text"):
        labels = set(g.label.dropna().astype(int))
        first = g.iloc[0]
        want[int(first.email_id)] = (None if first.label != first.label else int(first.label), len(g), len(labels) > 1)
    got = {r.email_id: (r.label, r.copies, r.labels_differ) for r in cleaning.dedup_keep_first(spark, odd).collect()}
    assert got == want
