"""Jobs over the clean corpus, against pandas over the emails' cleaned texts."""

import json

import numpy as np
import pandas as pd
import pytest
from inboxlens.plans import cleaning, corpus, quality, stages, tfidf
from inboxlens.plans.common import REQUIRED_COLUMNS, grouped_texts, survivors


@pytest.fixture(scope="module", params=["odd", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def first_copies(spark, folder):
    """The first email of each text that is not empty, with its label."""
    texts = cleaning.clean_text(spark, folder).toPandas()
    labels = pd.read_parquet(f"{folder}/mail_corpus.parquet", columns=["email_id", "label"])
    rows = texts.merge(labels.drop_duplicates("email_id"), on="email_id").set_index("email_id")
    return rows[rows.clean_text != ""].sort_index().drop_duplicates("clean_text")


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [part for part in plan.split("\n\n") if ") Exchange" in part.partition("\n")[0]]


def test_average_length_and_preview(spark, folder, first_copies):
    words = first_copies.clean_text.str.split(" ").map(len)
    assert cleaning.avg_tokens(spark, folder).first()[0] == pytest.approx(words.mean(), rel=1e-12)
    start = cleaning.preview_clean(spark, folder).collect()
    assert [(r.email_id, r.preview) for r in start] == [(first_copies.index[0], first_copies.clean_text.iloc[0][:160])]


def test_terms_of_each_text(spark, folder, first_copies):
    stops = {w.strip().lower() for w in pd.read_parquet(f"{folder}/stop_words.parquet").iloc[:, 0].dropna()}
    found = {r.email_id: r.terms for r in tfidf.email_ngrams(spark, folder).collect()}
    assert found.keys() == set(first_copies.index)
    for email, words in first_copies.clean_text.str.findall(r"[a-z0-9_]{2,}").items():
        kept = [w for w in words if w not in stops]
        assert found[email] == kept + [f"{a} {b}" for a, b in zip(kept, kept[1:])]


def test_saved_clean_table(spark, folder, first_copies, tmp_path):
    clean = stages.clean_stage(spark, folder, str(tmp_path / "out"))
    saved = spark.read.parquet(str(tmp_path / "out" / "clean")).toPandas().set_index("email_id").sort_index()
    assert clean.count() == len(saved) and saved.clean_text.to_dict() == first_copies.clean_text.to_dict()
    assert not saved[["subject", "body_raw"]].isna().any().any()
    summary = json.loads((tmp_path / "out" / "summary.json").read_text())
    assert summary["final_rows"] == len(saved)
    assert summary["input_rows"] == summary["dropped_empty"] + summary["dropped_duplicate"] + summary["final_rows"]
    assert summary["avg_tokens"] == pytest.approx(first_copies.clean_text.str.split(" ").map(len).mean())


def test_combined_text_and_columns(spark, folder):
    mail = pd.read_parquet(f"{folder}/mail_corpus.parquet")[["email_id", "subject", "body"]].fillna({"subject": "", "body": ""})
    expected = sorted(zip(mail.email_id, mail.subject + " . " + mail.body, mail.subject + " " + mail.body))
    assert sorted(tuple(r) for r in cleaning.combined_text(spark, folder).collect()) == expected
    assert [tuple(r) for r in quality.schema_check(spark, folder).collect()] == [(name, True) for name in REQUIRED_COLUMNS]


def test_length_quantiles_are_near_the_exact_ones(spark, folder):
    mail = pd.read_parquet(f"{folder}/mail_corpus.parquet")[["label", "body"]].dropna(subset="body")
    lengths = mail.body.str.strip().str.len().groupby(mail.label.fillna(-1))
    found = {-1 if r.label is None else r.label: r for r in corpus.approx_body_length_quantiles(spark, folder).collect()}
    assert found.keys() == set(lengths.groups)
    for label, some in lengths:
        ranks, row = np.sort(some.to_numpy()), found[label]
        assert row.bodies == len(ranks)
        for share, value in zip((0.25, 0.5, 0.75, 0.99), (row.q25, row.q50, row.q75, row.q99)):
            low, high = np.searchsorted(ranks, value, "left"), np.searchsorted(ranks, value, "right")
            assert low < high and low - 1 - 0.01 * len(ranks) <= share * len(ranks) <= high + 1 + 0.01 * len(ranks)


def test_first_copies_are_found_without_sorting_texts(spark):
    mail = [(1, 1, "a", "word"), (2, 0, "A", "<b>word</b>"), (3, 0, None, "other"), (3, 0, None, "other"), (4, 1, "", "..")]
    mail = spark.createDataFrame(mail, "email_id long, label int, subject string, body string")
    found = survivors(mail)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "a word"), (3, 0, "other")]
    groups = {r.clean_text: (r.copies, r.email_id) for r in grouped_texts(mail).collect()}
    assert groups == {"a word": (2, 1), "other": (2, 3), "": (1, 4)}
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
