"""Roll-ups of the scoring-request log.

The log is at-least-once: a request id that occurs on several rows is one request with
identical copies.  Copies are removed by one aggregation on request id (partial
aggregation first, so a repeated id collapses map-side); the daily roll-ups then run
with partial aggregation before their own, much smaller, shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.timeparts import utc_day
from inboxlens.operators.ranking import exclusive_running_sums

LOG_COLUMNS = ("request_id", "logged_at", "model_version", "status_code", "predicted_label",
               "probability", "threshold", "latency_ms", "segment")


def distinct_requests(log: DataFrame, columns=None) -> DataFrame:
    """One row per request id (its rows are copies, so any one of them stands for all)."""
    cols = [c for c in (columns or log.columns) if c != "request_id"]
    return log.groupBy("request_id").agg(*[F.first(c).alias(c) for c in cols])


def daily_rollup(requests: DataFrame) -> DataFrame:
    """Per UTC day and model version (null is its own group)."""
    return requests.groupBy(utc_day("logged_at").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") != 200).cast("long").alias("errors"),
        F.count_if(F.col("predicted_label") == 1).cast("long").alias("positives"),
        F.try_divide(
            F.count_if(F.col("predicted_label") == 1).cast("double"),
            F.count("predicted_label").cast("double"),
        ).alias("positive_rate"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").cast("long").alias("max_latency_ms"),
    )


def version_summary(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per released version (versions without traffic included): traffic and outcomes."""
    per = requests.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.try_divide(F.count_if(F.col("status_code") != 200).cast("double"), F.count(F.lit(1)).cast("double")).alias("error_rate"),
        F.try_divide(
            F.count_if(F.col("predicted_label") == 1).cast("double"), F.count("predicted_label").cast("double")
        ).alias("positive_rate"),
        F.avg("probability").alias("mean_probability"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
    )
    return versions.select("model_version", "released_at", "threshold").join(per, "model_version", "left").select(
        "model_version", "released_at", "threshold",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        "error_rate", "positive_rate", "mean_probability", "first_seen", "last_seen",
    )


def score_drift(requests: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Daily mean probability per version against the version's first ``baseline_days``.

    The daily table has one row per day and version, so the per-version window over it
    is small; the request rows are aggregated before it.
    """
    ok = requests.where((F.col("status_code") == 200) & F.col("probability").isNotNull())
    daily = ok.groupBy(utc_day("logged_at").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("probability").alias("_psum"),
        F.try_divide(
            F.count_if(F.col("predicted_label") == 1).cast("double"), F.count("predicted_label").cast("double")
        ).alias("positive_rate"),
    )
    w = Window.partitionBy("model_version")
    first = F.min("day").over(w)
    in_base = F.col("day") < F.date_add(first, baseline_days)
    base = F.sum(F.when(in_base, F.col("_psum"))).over(w) / F.sum(F.when(in_base, F.col("requests"))).over(w)
    mean = F.col("_psum") / F.col("requests")
    return daily.select(
        "day", "model_version", "requests", mean.alias("mean_probability"), "positive_rate",
        (mean - base).alias("drift"),
    )


def latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: requests, and approximate p50/p95/p99 latency (observed values whose
    rank is within 1/accuracy of the exact rank; sketches merge across tasks)."""
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        requests.groupBy(utc_day("logged_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), pct.alias("_p"))
        .select(
            "day", "requests",
            F.col("_p")[0].cast("long").alias("p50_ms"),
            F.col("_p")[1].cast("long").alias("p95_ms"),
            F.col("_p")[2].cast("long").alias("p99_ms"),
        )
    )


def judged_requests(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Served scores with the outcome reported for them: ``model_version, probability, outcome``.

    Of several reports with a verdict the latest counts, of equally late ones the higher label.
    Choosing it is an aggregation, so repeated reports change nothing and collapse early.
    """
    verdict = F.max(F.struct("reported_at", "confirmed_label"))["confirmed_label"]
    outcomes = reports.where("confirmed_label is not null").groupBy("request_id").agg(verdict.alias("outcome"))
    served = requests.where("status_code = 200 and probability is not null")
    return served.join(outcomes, "request_id").select("model_version", "probability", "outcome")


def served_calibration(judged: DataFrame, bands: int = 10) -> DataFrame:
    """Per model version and band of probability, the phishing rate against the mean probability.

    ``calibration_error`` is the mean absolute gap of the version's bands, weighted by requests.
    """
    band = sum(((F.col("probability") >= k / bands).cast("int") for k in range(1, bands)), F.lit(0))
    found = judged.groupBy("model_version", band.alias("band")).agg(
        F.count("*").alias("requests"), F.avg("probability").alias("mean_probability"), F.avg("outcome").alias("phishing_rate"),
    ).withColumn("gap", F.col("phishing_rate") - F.col("mean_probability"))
    version = Window.partitionBy("model_version")  # a row for each band
    error = F.sum(F.abs("gap") * F.col("requests")).over(version) / F.sum("requests").over(version)
    return found.withColumn("calibration_error", error)


def threshold_costs(judged: DataFrame, miss_cost: float = 1.0) -> DataFrame:
    """What each served probability would have cost as threshold, per model version.

    A false alarm costs 1, a missed phishing email ``miss_cost``.  ``cheapest`` marks the lowest
    cost of a version, of equal ones the highest threshold.  Requests below a threshold come
    from running sums over ranges of probabilities, so a busy version is not one task's work.
    """
    # Versions may be null, which a join would lose.
    named = judged.withColumn("version", F.coalesce(F.concat(F.lit("v"), "model_version"), F.lit("")))
    scores = named.groupBy("version", "model_version", F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("outcome") == 1).alias("bad"), F.count_if(F.col("outcome") == 0).alias("good"),
    )
    sums = exclusive_running_sums(scores, ["version"], "threshold", ["bad", "good"])
    alarms, missed = F.col("good_total") - F.col("good_before"), F.col("bad_before")
    costs = sums.select(
        "version", "model_version", "threshold", (alarms + F.col("bad_total") - missed).alias("flagged"),
        alarms.alias("false_positives"), missed.alias("false_negatives"),
        F.try_divide(alarms.cast("double"), F.col("good_total").cast("double")).alias("false_positive_rate"),
        F.try_divide(missed.cast("double"), F.col("bad_total").cast("double")).alias("false_negative_rate"),
        (alarms + F.lit(float(miss_cost)) * missed).alias("cost"),
    )
    best = costs.groupBy("version").agg(F.max(F.struct(-F.col("cost"), F.col("threshold")))["threshold"].alias("best"))
    return costs.join(best, "version").withColumn("cheapest", F.col("threshold") == F.col("best")).drop("version", "best")
