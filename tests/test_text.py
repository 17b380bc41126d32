"""Text operators: written-out examples, and properties that hold over whole tables."""

import pandas as pd
import pytest

from inboxlens.functions import text as TX
from inboxlens.operators.cleaning import with_clean_text

EDGE = [
    ("Re: Hi", "See you at 5?"),
    ("WIN $100!", "Click http://a.co/1 now!"),
    ("", "<p>Bank &amp; <b>pay</b></p>"),
    ("\tFWD: x", "wonderful freedom, act now"),
    ("résumé", "x² £5"),
    ("", ""),
    (None, None),
    ("a", "Mail Bob.X+1@ex-a.co.uk."),
    ("a", "bob@www.example.com"),
    ("a", "awww.nice day"),
    ("a", "http://é.com/x"),
    ("a", "don’t ﬁle Straße"),
    ("a", "AT&amp;T"),
    ("a", "<script>x()</script><p>Hi</p>"),
    ("a", "Bob <bob@example.com>"),
    ("a", "<!-- hidden --> <STYLE>p{}</STYLE>visible &lt;b&gt; &#233; 5 < 6"),
    ("a", "x < y and z <<<< unclosed"),
    ("winnerefund", "ACT NOW  zero​width ①②"),
    ("Ünïcödé ＦＵＬＬ", "emoji 😀 CJK 漢字 tab\tnew\nline"),
]


def _edge_df(spark):
    return spark.createDataFrame(
        [(i, s, b) for i, (s, b) in enumerate(EDGE)], "email_id long, subject string, body string"
    )


def _corpus_pdf(spark, path):
    return spark.read.parquet(f"{path}/mail_corpus.parquet").select("email_id", "subject", "body")


# Feature values worked out by hand for the first two edge cases, in matrix order.
BY_HAND = {
    0: (13, 4, 6, 2, 0, 0, 0, 0, 0, 1, 1, 0.05, 0.25, 0, 0, 2.167, 0, 1),
    1: (24, 6, 9, 2, 1, 1, 0, 0, 2, 0, 4, 0.1176, 0.2222, 1, 1, 2.75, 1, 0),
}


def test_clean_text_documented_examples(spark):
    rows = with_clean_text(_edge_df(spark).select("email_id", TX.combine_subject_body("subject", "body").alias("raw")), "raw")
    got = {r.email_id: r.clean_text for r in rows.collect()}
    assert got[0] == "re hi see you at 5"
    assert got[1] == "win 100 click urltoken now"
    assert got[2] == "bank pay"
    assert got[4] == "re sume x2 5"
    assert got[5] == ""
    assert got[7] == "a mail emailtoken"
    assert got[8] == "a bob urltoken"
    assert got[9] == "a a urltoken day"
    assert got[10] == "a urltoken com x"
    assert got[11] == "a don t file stra e"
    assert got[12] == "a at amp t"
    assert got[13] == "a hi"
    assert got[14] == "a bob"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_text_is_single_spaced_ascii_words(spark, folder, request):
    corpus = spark.read.parquet(f"{request.getfixturevalue(folder)}/mail_corpus.parquet")
    cleaned = with_clean_text(corpus.select("email_id", TX.combine_subject_body("subject", "body").alias("raw")), "raw")
    assert cleaned.where("clean_text is null or not clean_text rlike '^([a-z0-9]+( [a-z0-9]+)*)?$'").isEmpty()


def test_strip_html_and_nfkd(spark):
    rows = _edge_df(spark).select("email_id", TX.combine_subject_body("subject", "body").alias("raw"))
    got = {r.email_id: (r.h, r.n) for r in rows.select("email_id", TX.strip_html("raw").alias("h"), TX.unicode_nfkd("raw").alias("n")).collect()}
    assert got[12][0].endswith("AT&amp;T") and "x()" not in got[13][0] and "Hi" in got[13][0]
    assert "hidden" not in got[15][0] and "<b>" in got[15][0] and "5 < 6" in got[15][0]
    assert got[11][1].endswith("don t file Stra e") and "FULL" in got[18][1]


def test_mask_urls_and_emails(spark):
    df = spark.createDataFrame([("awww.nice day",), ("bob@www.example.com",), ("x HTTPS://a.b/c y www.q",)], "raw string")
    got = [r[0] for r in df.select(TX.mask_urls("raw")).collect()]
    assert got[0] == "a urltoken  day"
    assert got[2] == "x  urltoken  y  urltoken "
    m = [r[0] for r in df.select(TX.mask_emails(TX.mask_urls("raw"))).collect()]
    assert m[1] == "bob@ urltoken "
    e = spark.createDataFrame([("Mail Bob.X+1@ex-a.co.uk.",)], "raw string")
    assert e.select(TX.mask_emails("raw")).first()[0] == "Mail  emailtoken ."
