"""Sender parsing and segment lookup, plus corpus roll-ups by sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.text import strip_unicode_whitespace
from inboxlens.functions.timeparts import utc_day
from inboxlens.operators.joins import broadcast_if_small

UNKNOWN = "unknown"


def sender_address(sender) -> F.Column:
    """The address inside the last '<...>' when present, else the whole value; trimmed
    and lower-cased, so display names and case do not matter."""
    s = F.col(sender) if isinstance(sender, str) else sender
    inner = F.regexp_extract(s, r"(?s).*<([^>]*)>", 1)
    bracketed = s.rlike(r"(?s)<[^>]*>")
    return F.lower(strip_unicode_whitespace(F.when(bracketed, inner).otherwise(s)))


def normalize_domain(d) -> F.Column:
    """Trimmed, lower-cased, without a trailing dot."""
    d = F.col(d) if isinstance(d, str) else d
    return F.regexp_replace(F.lower(strip_unicode_whitespace(d)), r"\.$", "")


def sender_domain(sender) -> F.Column:
    """The text after the last '@', up to '>' or the end, normalized; null without '@'."""
    s = F.col(sender) if isinstance(sender, str) else sender
    after = F.substring_index(F.substring_index(s, "@", -1), ">", 1)
    return F.when(F.instr(s, "@") > 0, normalize_domain(after))


def domain_segments(domains: DataFrame) -> DataFrame:
    """One segment per normalized domain: the alphabetically first non-null one."""
    return (
        domains.select(normalize_domain("domain").alias("domain"), "segment")
        .groupBy("domain")
        .agg(F.min("segment").alias("segment"))
    )


def with_segment(df: DataFrame, domains: DataFrame, sender: str = "sender") -> DataFrame:
    """Adds ``segment`` from the sender's domain; 'unknown' when absent or null.

    The domain list is a hand-kept lookup table; it is broadcast after a size check,
    otherwise joined by shuffle.
    """
    lookup = broadcast_if_small(domain_segments(domains))
    keyed = df.withColumn("_domain", sender_domain(sender))
    joined = keyed.join(lookup.withColumnRenamed("domain", "_domain"), "_domain", "left")
    return joined.withColumn("segment", F.coalesce(F.col("segment"), F.lit(UNKNOWN))).drop("_domain")


def label_rate_by_segment(corpus: DataFrame, domains: DataFrame) -> DataFrame:
    rows = with_segment(corpus.select("sender", "label"), domains)
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("emails"),
        F.count("label").alias("labeled"),
        F.count_if(F.col("label") == 1).cast("long").alias("phishing"),
    ).withColumn("phishing_rate", F.try_divide(F.col("phishing").cast("double"), F.col("labeled").cast("double")))


def approx_distinct_senders(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of ``received_at``: emails, and distinct sender addresses estimated
    with HyperLogLog++ (partial sketches merge, so a busy day is not one task's work)."""
    return corpus.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("emails"),
        F.approx_count_distinct(sender_address("sender"), rsd).alias("distinct_senders"),
    )


def domain_drift(corpus: DataFrame, domains: DataFrame) -> DataFrame:
    """Each sender domain's share of the mail of every week, and how it changed.

    Weeks begin on Monday, 00:00 UTC, by ``received_at``.  ``change`` compares with the calendar
    week before, in which a domain without mail had a share of 0; ``is_new`` marks a domain's
    first week.  Mail without a sender domain counts under ''.
    """
    week = F.trunc(utc_day("received_at"), "week").alias("week_start")
    weekly = corpus.groupBy(week, F.coalesce(sender_domain("sender"), F.lit("")).alias("domain")).agg(F.count("*").alias("emails"))
    listed = domain_segments(domains).where("domain <> ''")
    weekly = weekly.join(listed, "domain", "left").withColumn("segment", F.coalesce("segment", F.lit(UNKNOWN)))
    of_week = weekly.groupBy("week_start").agg(F.sum("emails").alias("all_emails"))
    of_segment = weekly.groupBy("week_start", "segment").agg(F.sum("emails").alias("segment_emails"))
    shares = weekly.join(of_week, "week_start").join(of_segment, ["week_start", "segment"]).withColumn("share", F.col("emails") / F.col("all_emails"))
    # One row for each week that a domain sent mail in.
    own = Window.partitionBy("domain").orderBy(F.unix_date("week_start"))
    before = F.coalesce(F.sum("share").over(own.rangeBetween(-7, -7)), F.lit(0.0))
    return shares.select(
        "week_start", "domain", "segment", "emails", "share", (F.col("segment_emails") / F.col("all_emails")).alias("segment_share"),
        (F.col("share") - before).alias("change"), (F.row_number().over(own) == 1).alias("is_new"),
    )
