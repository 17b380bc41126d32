"""Corpus analytics: senders, segments, length quantiles, repeated texts and templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators import quality as Q
from inboxlens.operators import senders as SD
from inboxlens.operators.cleaning import text_key
from inboxlens.plans.common import cleaned, corpus
from inboxlens.sources.tables import read_table

_WS = r"'^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$'"

LABEL_RATE_BY_SEGMENT_SQL = f"""
WITH d AS (
  SELECT regexp_replace(lower(regexp_replace(domain, {_WS}, '', 'g')), '\\.$', '') AS domain,
         min(segment) AS segment
  FROM sender_domains GROUP BY 1),
m AS (
  SELECT label, CASE WHEN strpos(sender, '@') > 0 THEN
           regexp_replace(lower(regexp_replace(split_part(string_split(sender, '@')[-1], '>', 1), {_WS}, '', 'g')), '\\.$', '')
         END AS domain
  FROM mail_corpus)
SELECT coalesce(d.segment, 'unknown') AS segment, count(*) AS emails, count(m.label) AS labeled,
       count(*) FILTER (WHERE m.label = 1) AS phishing,
       CAST(count(*) FILTER (WHERE m.label = 1) AS DOUBLE) / NULLIF(count(m.label), 0) AS phishing_rate
FROM m LEFT JOIN d ON m.domain = d.domain GROUP BY 1
"""


SENDER_DOMAIN_DRIFT_SQL = f"""
WITH d AS (
  SELECT regexp_replace(lower(regexp_replace(domain, {_WS}, '', 'g')), '\\.$', '') AS domain, min(segment) AS segment
  FROM sender_domains GROUP BY 1),
m AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', received_at) AS DATE)) AS DATE) AS week_start,
         coalesce(CASE WHEN strpos(sender, '@') > 0 THEN
           regexp_replace(lower(regexp_replace(split_part(string_split(sender, '@')[-1], '>', 1), {_WS}, '', 'g')), '\\.$', '')
         END, '') AS domain
  FROM mail_corpus),
w AS (
  SELECT week_start, m.domain, CASE WHEN m.domain = '' THEN 'unknown' ELSE coalesce(any_value(d.segment), 'unknown') END AS segment, count(*) AS emails
  FROM m LEFT JOIN d ON m.domain = d.domain GROUP BY 1, 2),
s AS (
  SELECT *, emails / sum(emails) OVER (PARTITION BY week_start) AS share,
         sum(emails) OVER (PARTITION BY week_start, segment) / sum(emails) OVER (PARTITION BY week_start) AS segment_share
  FROM w)
SELECT s.week_start, s.domain, s.segment, s.emails, s.share, s.segment_share, s.share - coalesce(b.share, 0) AS change,
       NOT EXISTS (SELECT 1 FROM w e WHERE e.domain = s.domain AND e.week_start < s.week_start) AS is_new
FROM s LEFT JOIN s b ON b.domain = s.domain AND b.week_start = s.week_start - 7
"""


def label_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and phishing rate per sender segment ('unknown' for unlisted domains)."""
    return SD.label_rate_by_segment(corpus(spark, data_dir), read_table(spark, data_dir, "sender_domains"))


def sender_domain_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of mail per sender domain and segment, and which domains are new."""
    return SD.domain_drift(corpus(spark, data_dir), read_table(spark, data_dir, "sender_domains"))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails and approximate distinct sender addresses per UTC day of arrival."""
    return SD.approx_distinct_senders(corpus(spark, data_dir))


def approx_body_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per label (null its own group): bodies, and approximate quartiles and 99th
    percentile of the stripped body length."""
    df = corpus(spark, data_dir).where(F.col("body").isNotNull())
    pct = F.percentile_approx(Q.stripped_length("body"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        df.groupBy("label")
        .agg(F.count(F.lit(1)).alias("bodies"), pct.alias("_q"))
        .select("label", "bodies", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))])
    )


def top_duplicate_texts(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` cleaned texts with most copies: distinct senders, phishing copies and
    the first email id; ranked by copies, ties by first email id.

    Exact distinct senders come from a first grouping by (text, sender address) and a
    second by text, both with partial aggregation before their shuffles; texts are keyed
    by their SHA-256 digest, so no text is shuffled.
    """
    rows = cleaned(corpus(spark, data_dir), extra=("sender",)).select(
        "email_id", "label", "clean_text", text_key().alias("text_key"), SD.sender_address("sender").alias("addr")
    )
    pairs = rows.groupBy("text_key", "addr").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("ph"),
        F.min("email_id").alias("first"),
        F.max(F.length("clean_text")).alias("len"),
    )
    texts = (
        pairs.groupBy("text_key")
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.count("addr").cast("long").alias("senders"),
            F.sum("ph").cast("long").alias("phishing"),
            F.min("first").alias("first_email_id"),
            F.max("len").alias("len"),
        )
        .where(F.col("len") > 0)
    )
    best = texts.orderBy(F.col("copies").desc(), F.col("first_email_id").asc()).limit(top)
    # At most ``top`` rows remain, so ranking them in one ordered window is bounded.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("copies").desc(), F.col("first_email_id").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "first_email_id", "copies", "senders", "phishing"
    )


def template_text(clean_text) -> F.Column:
    """A cleaned text with every digit run replaced by ``0``.

    Cleaning already turns links and addresses into placeholder tokens, so two emails
    cut from one template that differ only in links, amounts, dates or reference
    numbers get the same template text.
    """
    c = F.col(clean_text) if isinstance(clean_text, str) else clean_text
    return F.regexp_replace(c, "[0-9]+", "0")


def duplicate_templates(spark: SparkSession, data_dir: str, min_texts: int = 2, sample_chars: int = 160) -> DataFrame:
    """Near-duplicate clusters: cleaned texts that share a template (``template_text``)
    but are not identical, which exact keep-first de-duplication leaves as separate
    training rows.

    One row per template with at least ``min_texts`` distinct cleaned texts: a SHA-256
    key of the template, its emails, distinct texts, distinct sender addresses, label
    mix, first email id and the start of the template.  All clusters are reported.

    The first aggregation runs over two grouping sets, (template, text) and (template,
    sender), so one shuffle with partial aggregation yields both distinct counts; the
    second groups those rows by template.  Rows are keyed by hashes, so no full text is
    shuffled, and a template held by a third of the corpus collapses to a few rows per
    map task before either shuffle.
    """
    rows = cleaned(corpus(spark, data_dir), extra=("sender",)).select(
        "email_id", "label",
        F.sha2(template_text("clean_text"), 256).alias("template_key"),
        F.sha2(F.col("clean_text"), 256).alias("text_key"),
        F.substring(template_text("clean_text"), 1, sample_chars).alias("sample"),
        SD.sender_address("sender").alias("addr"),
    )
    first = F.min_by(F.struct("email_id", "sample"), "email_id")
    level1 = rows.groupingSets(
        [["template_key", "text_key"], ["template_key", "addr"]], "template_key", "text_key", "addr"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("ph"),
        F.count_if(F.col("label") == 0).alias("lg"),
        F.count_if(F.col("label").isNull()).alias("un"),
        first.alias("first"),
    )
    by_text = F.col("text_key").isNotNull() & (F.col("gid") == 1)
    by_sender = F.col("gid") == 2
    clusters = level1.groupBy("template_key").agg(
        F.sum(F.when(by_text, F.col("n"))).cast("long").alias("emails"),
        F.count_if(by_text).cast("long").alias("distinct_texts"),
        F.count_if(by_sender & F.col("addr").isNotNull()).cast("long").alias("senders"),
        F.sum(F.when(by_text, F.col("ph"))).cast("long").alias("phishing"),
        F.sum(F.when(by_text, F.col("lg"))).cast("long").alias("legitimate"),
        F.sum(F.when(by_text, F.col("un"))).cast("long").alias("unlabeled"),
        F.min("first").alias("first"),
    )
    return clusters.where(
        (F.col("distinct_texts") >= min_texts) & (F.length("first.sample") > 0)
    ).select(
        "template_key", "emails", "distinct_texts", "senders", "phishing", "legitimate", "unlabeled",
        F.col("first.email_id").alias("first_email_id"), F.col("first.sample").alias("sample"),
    )
