"""Jobs of the cleaning step: each text transform on its own, de-duplication and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions import text as TX
from inboxlens.operators import cleaning as CL
from inboxlens.plans.common import cleaned, corpus


def _raw():
    return TX.combine_subject_body("subject", "body", " . ")


def combined_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled subject and body joined in the cleaning form and in the feature form."""
    df = corpus(spark, data_dir)
    return df.select(
        "email_id",
        TX.combine_subject_body("subject", "body", " . ").alias("clean_input"),
        TX.combine_subject_body("subject", "body", " ").alias("feature_input"),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every email's subject and body as single-spaced lower-case ASCII words."""
    df = corpus(spark, data_dir).select("email_id", _raw().alias("raw"))
    return CL.with_clean_text(df, "raw").select("email_id", "clean_text")


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every email whose raw text holds markup; others unchanged."""
    df = corpus(spark, data_dir)
    return df.select("email_id", TX.strip_html(_raw()).alias("text"))


def unicode_nfkd(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFKD of the raw text with every non-printable-ASCII character blanked."""
    df = corpus(spark, data_dir)
    return df.select("email_id", TX.unicode_nfkd(_raw()).alias("text"))


def mask_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text with each link replaced by a placeholder, and the number replaced."""
    df = corpus(spark, data_dir).select("email_id", _raw().alias("raw"))
    return df.select(
        "email_id",
        TX.mask_urls("raw").alias("text"),
        TX.count_urls("raw").alias("urls_masked"),
    )


def mask_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-masked raw text with each address replaced by a placeholder."""
    df = corpus(spark, data_dir).select("email_id", TX.mask_urls(_raw()).alias("masked"))
    return df.select(
        "email_id",
        TX.mask_emails("masked").alias("text"),
        TX.count_emails("masked").cast("int").alias("addresses_masked"),
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct non-empty clean text: first email, its label, copies, label conflict."""
    return CL.keep_first_summary(cleaned(corpus(spark, data_dir)))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering cleaning, dropped as empty, dropped as duplicate, and surviving."""
    return CL.cleaning_funnel(cleaned(corpus(spark, data_dir)))


def avg_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of words per surviving email after cleaning."""
    return CL.avg_tokens(cleaned(corpus(spark, data_dir)))


def preview_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start of the first surviving cleaned email."""
    return CL.preview(cleaned(corpus(spark, data_dir)))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean texts whose copies carry different labels: label noise to audit.

    Per non-empty clean text with both a phishing and a legitimate copy: the first
    email, the number of copies and the count of each label.
    """
    groups = cleaned(corpus(spark, data_dir)).groupBy(CL.text_key().alias("_text_key")).agg(
        F.min("email_id").alias("first_email_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("label") == 1).cast("long").alias("phishing"),
        F.count_if(F.col("label") == 0).cast("long").alias("legitimate"),
        F.max(F.length("clean_text")).alias("_len"),
    )
    return groups.where((F.col("_len") > 0) & (F.col("phishing") > 0) & (F.col("legitimate") > 0)).select(
        "first_email_id", "copies", "phishing", "legitimate"
    )
