"""Streaming jobs: arrival counts and featurizing of incoming mail, and a log roll-up.

Repeated deliveries are removed by streaming de-duplication on the id.  No watermark
is set, because late rows must still count: the de-duplication state keeps every id
seen.  On a cluster, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on disk.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.structural import FEATURES, feature_columns
from inboxlens.functions.text import combine_subject_body, strip_unicode_whitespace
from inboxlens.operators.cleaning import with_clean_text
from inboxlens.sources.storage import work_path
from inboxlens.sources.tables import table_path
from inboxlens.streaming.runner import file_stream, run_append, run_complete

FEATURE_SUBSET = ("body_char_len", "num_urls", "num_html_tags", "urgent_word_count", "subject_is_reply")


def arrival_counts(stream: DataFrame) -> DataFrame:
    """Arrivals and consented arrivals per UTC hour window and normalized channel."""
    channel = F.lower(strip_unicode_whitespace("channel"))
    return (
        stream.dropDuplicates(["arrival_id"])
        .groupBy(F.window("arrived_at", "1 hour").alias("w"), channel.alias("channel"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("consent")).cast("long").alias("with_consent"))
        .select(F.col("w.start").alias("window_start"), "channel", "arrivals", "with_consent")
    )


def featurize_incoming(stream: DataFrame) -> DataFrame:
    """One row per consented arrival: clean text and five structural features; the raw
    subject and body are not kept."""
    rows = stream.where(F.col("consent")).dropDuplicates(["arrival_id"])
    feats = dict(zip(FEATURES, feature_columns("subject", "body")))
    staged = rows.select(
        "arrival_id", "arrived_at", *[feats[n] for n in FEATURE_SUBSET],
        combine_subject_body("subject", "body").alias("_raw"),
    )
    return with_clean_text(staged, "_raw").select(
        "arrival_id", "arrived_at", "clean_text", *FEATURE_SUBSET
    )


def status_counts(stream: DataFrame) -> DataFrame:
    """Requests per UTC hour window and status code, each request id once."""
    return (
        stream.dropDuplicates(["request_id"])
        .groupBy(F.window("logged_at", "1 hour").alias("w"), "status_code")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "status_code", "requests")
    )


def lasting_path(spark: SparkSession, job: str, source: str) -> str:
    """Where a job keeps its checkpoint and results for one source, found again on restart."""
    return work_path(spark, job, hashlib.sha256(source.encode()).hexdigest()[:24])


def streaming_arrival_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or lasting_path(spark, "streaming_arrival_counts", table_path(data_dir, "incoming_mail"))
    return run_complete(arrival_counts(file_stream(spark, table_path(data_dir, "incoming_mail"))), out)


def streaming_featurize_incoming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or lasting_path(spark, "streaming_featurize_incoming", table_path(data_dir, "incoming_mail"))
    return run_append(featurize_incoming(file_stream(spark, table_path(data_dir, "incoming_mail"))), out)


def streaming_log_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or lasting_path(spark, "streaming_log_rollup", table_path(data_dir, "score_log"))
    return run_complete(status_counts(file_stream(spark, table_path(data_dir, "score_log"))), out)
