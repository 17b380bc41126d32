"""Streaming jobs: results equal batch computations and survive a restart."""

from pyspark.sql import functions as F

from inboxlens.functions.text import strip_unicode_whitespace
from inboxlens.streaming import jobs as SJ


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_arrival_counts_match_batch_and_restart(spark, sf001, tmp_path):
    out = str(tmp_path / "arrivals")
    got = SJ.streaming_arrival_counts(spark, sf001, out)
    inc = spark.read.parquet(f"{sf001}/incoming_mail.parquet").dropDuplicates(["arrival_id"])
    want = inc.groupBy(
        F.window("arrived_at", "1 hour").start.alias("window_start"),
        F.lower(strip_unicode_whitespace("channel")).alias("channel"),
    ).agg(F.count(F.lit(1)).alias("arrivals"), F.count_if("consent").cast("long").alias("with_consent"))
    cols = ["window_start", "channel", "arrivals", "with_consent"]
    assert _rows(got, cols) == _rows(want, cols)
    again = SJ.streaming_arrival_counts(spark, sf001, out)
    assert _rows(again, cols) == _rows(want, cols)


def test_log_rollup_counts_every_request_once(spark, odd, tmp_path):
    out = str(tmp_path / "log")
    got = SJ.streaming_log_rollup(spark, odd, out)
    log = spark.read.parquet(f"{odd}/score_log.parquet").dropDuplicates(["request_id"])
    want = log.groupBy(F.window("logged_at", "1 hour").start.alias("window_start"), "status_code").count()
    assert _rows(got, ["window_start", "status_code", "requests"]) == _rows(want, ["window_start", "status_code", "count"])
    assert _rows(SJ.streaming_log_rollup(spark, odd, out), ["window_start", "status_code", "requests"]) == _rows(
        want, ["window_start", "status_code", "count"])


def test_featurize_incoming_once_per_arrival(spark, odd, tmp_path):
    out = str(tmp_path / "feat")
    got = SJ.streaming_featurize_incoming(spark, odd, out)
    inc = spark.read.parquet(f"{odd}/incoming_mail.parquet")
    ids = inc.where(F.col("consent")).select("arrival_id").distinct().count()
    assert got.count() == ids == got.select("arrival_id").distinct().count()
    assert "body" not in got.columns and "subject" not in got.columns
    assert SJ.streaming_featurize_incoming(spark, odd, out).count() == ids
