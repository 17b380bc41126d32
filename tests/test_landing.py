"""Landing raw CSV files, adding mail month by month, and the resumable run to the baseline."""

import os
from collections import Counter

import pytest

from inboxlens.functions.timeparts import utc_month
from inboxlens.plans import cleaning, updates
from inboxlens.sources.tables import read_table


def write(root, name, header, *records):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *records]) + "\n")


# Made-up mail for the test.
A = "sender,receiver,date,subject,body,label,urls"
B = "urls,label,note,body,subject,date,receiver,sender"


def expected_months(spark, d):
    texts = {r.email_id: r.clean_text for r in cleaning.clean_text(spark, d).collect()}
    months = {r.email_id: r.month for r in read_table(spark, d, "mail_corpus").select("email_id", utc_month("received_at").alias("month")).collect()}
    known, rows = {}, []
    for month in sorted(set(months.values())):
        counts, new = Counter(), {}
        for email_id in sorted(i for i, m in months.items() if m == month):
            text = texts[email_id]
            kind = "empty" if not text else "known" if text in known else "repeated" if text in new else "added"
            counts[kind] += 1
            if kind == "added":
                new[text] = email_id
        known |= new
        rows.append((month, sum(counts.values()), *(counts[kind] for kind in ("empty", "known", "repeated", "added")), len(known)))
    return rows, known


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_months_are_added_once(spark, request, tmp_path, monkeypatch, folder):
    d, table = request.getfixturevalue(folder), f"{tmp_path}/clean"
    rows, texts = expected_months(spark, d)
    stop, commit = rows[len(rows) // 2][0], updates.commit

    def stopped(spark, marker, facts):
        if str(stop) in marker:
            raise RuntimeError("stopped")
        return commit(spark, marker, facts)

    monkeypatch.setattr(updates, "commit", stopped)
    with pytest.raises(RuntimeError):
        updates.monthly_corpus_update(spark, d, table)
    monkeypatch.setattr(updates, "commit", commit)
    assert sorted(map(tuple, updates.monthly_corpus_update(spark, d, table).collect())) == rows
    monkeypatch.setattr(updates, "add_month", None)  # a further run has nothing to add
    assert sorted(map(tuple, updates.monthly_corpus_update(spark, d, table).collect())) == rows
    saved = updates.clean_table(spark, table).select("email_id", "clean_text").collect()
    assert len(saved) == len(texts) and {r.clean_text: r.email_id for r in saved} == texts
