"""Operational jobs over the scoring log and model releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.functions.structural import feature_columns
from inboxlens.functions.timeparts import utc_month
from inboxlens.operators import scorelog as SL
from inboxlens.operators.drift import feature_drift
from inboxlens.plans.common import corpus
from inboxlens.sources.tables import read_table

_DEDUP = "(SELECT DISTINCT * FROM score_log)"

SCORE_LOG_ROLLUP_SQL = f"""
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, model_version, count(*) AS requests,
       count(*) FILTER (WHERE status_code <> 200) AS errors,
       count(*) FILTER (WHERE predicted_label = 1) AS positives,
       CAST(count(*) FILTER (WHERE predicted_label = 1) AS DOUBLE)
         / NULLIF(count(predicted_label), 0) AS positive_rate,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM {_DEDUP} GROUP BY 1, 2
"""

MODEL_VERSION_SUMMARY_SQL = f"""
WITH r AS (
  SELECT model_version, count(*) AS requests,
         CAST(count(*) FILTER (WHERE status_code <> 200) AS DOUBLE) / count(*) AS error_rate,
         CAST(count(*) FILTER (WHERE predicted_label = 1) AS DOUBLE)
           / NULLIF(count(predicted_label), 0) AS positive_rate,
         avg(probability) AS mean_probability, timezone('UTC', min(logged_at)) AS first_seen,
         timezone('UTC', max(logged_at)) AS last_seen
  FROM {_DEDUP} GROUP BY 1)
SELECT v.model_version, timezone('UTC', v.released_at) AS released_at, v.threshold, coalesce(r.requests, 0) AS requests,
       r.error_rate, r.positive_rate, r.mean_probability, r.first_seen, r.last_seen
FROM model_versions v LEFT JOIN r USING (model_version)
"""

SCORE_DRIFT_DAILY_SQL = f"""
WITH d AS (
  SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, model_version, count(*) AS requests,
         sum(probability) AS psum,
         CAST(count(*) FILTER (WHERE predicted_label = 1) AS DOUBLE)
           / NULLIF(count(predicted_label), 0) AS positive_rate
  FROM {_DEDUP} WHERE status_code = 200 AND probability IS NOT NULL GROUP BY 1, 2),
f AS (SELECT model_version, min(day) AS first_day FROM d GROUP BY 1),
b AS (SELECT d.model_version, sum(psum) / sum(requests) AS base
      FROM d JOIN f ON d.model_version IS NOT DISTINCT FROM f.model_version
      WHERE d.day < f.first_day + INTERVAL 7 DAY GROUP BY 1)
SELECT d.day, d.model_version, d.requests, d.psum / d.requests AS mean_probability,
       d.positive_rate, d.psum / d.requests - b.base AS drift
FROM d JOIN b ON d.model_version IS NOT DISTINCT FROM b.model_version
"""


_JUDGED = f"""
judged AS (
  SELECT l.model_version, l.probability, o.outcome
  FROM {_DEDUP} l JOIN (
    SELECT request_id, confirmed_label AS outcome FROM score_outcomes WHERE confirmed_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, confirmed_label DESC) = 1) o USING (request_id)
  WHERE l.status_code = 200 AND l.probability IS NOT NULL)
"""

SERVED_CALIBRATION_SQL = f"""
WITH {_JUDGED}, banded AS (
  SELECT model_version, CAST(len(list_filter([1, 2, 3, 4, 5, 6, 7, 8, 9], lambda k: probability >= k / 10.0::DOUBLE)) AS INT) AS band, probability, outcome FROM judged),
b AS (
  SELECT model_version, band, count(*) AS requests, avg(probability) AS mean_probability, avg(outcome) AS phishing_rate,
         avg(outcome) - avg(probability) AS gap
  FROM banded GROUP BY 1, 2)
SELECT *, sum(abs(gap) * requests) OVER v / sum(requests) OVER v AS calibration_error FROM b WINDOW v AS (PARTITION BY model_version)
"""

THRESHOLD_COSTS_SQL = f"""
WITH {_JUDGED}, t AS (SELECT DISTINCT model_version, probability AS threshold FROM judged),
c AS (
  SELECT t.model_version, t.threshold, count(*) FILTER (WHERE probability >= threshold) AS flagged,
         count(*) FILTER (WHERE probability >= threshold AND outcome = 0) AS false_positives,
         count(*) FILTER (WHERE probability < threshold AND outcome = 1) AS false_negatives,
         count(*) FILTER (WHERE outcome = 0) AS good, count(*) FILTER (WHERE outcome = 1) AS bad
  FROM t JOIN judged j ON t.model_version IS NOT DISTINCT FROM j.model_version GROUP BY 1, 2)
SELECT model_version, threshold, flagged, false_positives, false_negatives,
       CAST(false_positives AS DOUBLE) / NULLIF(good, 0) AS false_positive_rate,
       CAST(false_negatives AS DOUBLE) / NULLIF(bad, 0) AS false_negative_rate,
       CAST(false_positives + false_negatives AS DOUBLE) AS cost,
       row_number() OVER (PARTITION BY model_version ORDER BY false_positives + false_negatives, threshold DESC) = 1 AS cheapest
FROM c
"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.distinct_requests(read_table(spark, data_dir, "score_log"))


def score_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, errors, positive rate and latency per model version."""
    return SL.daily_rollup(_requests(spark, data_dir))


def model_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and outcome totals beside each released version's settings."""
    return SL.version_summary(_requests(spark, data_dir), read_table(spark, data_dir, "model_versions"))


def score_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drift of mean predicted probability against each version's first week."""
    return SL.score_drift(_requests(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily p50, p95 and p99 request latency."""
    return SL.latency_percentiles(_requests(spark, data_dir))


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.judged_requests(_requests(spark, data_dir), read_table(spark, data_dir, "score_outcomes"))


def served_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether served probabilities match the outcomes reported later, per model version and band."""
    return SL.served_calibration(_judged(spark, data_dir))


def threshold_costs(spark: SparkSession, data_dir: str, miss_cost: float = 1.0) -> DataFrame:
    """False alarms, missed phishing and cost of every possible threshold, per model version."""
    return SL.threshold_costs(_judged(spark, data_dir), miss_cost)


def incoming_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each structural feature of submitted mail is from the corpus, month by month."""
    arrivals = read_table(spark, data_dir, "incoming_mail").where("consent").dropDuplicates(["arrival_id"])
    new = arrivals.select(utc_month("arrived_at").alias("month_start"), *feature_columns("subject", "body"))
    return feature_drift(corpus(spark, data_dir).select(*feature_columns("subject", "body")), new)
