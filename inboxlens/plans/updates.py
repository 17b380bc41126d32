"""Keeping the clean table up to date month by month."""

from __future__ import annotations

import datetime
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.timeparts import utc_month
from inboxlens.operators import cleaning as CL
from inboxlens.plans.common import corpus
from inboxlens.sources.landing import commit, committed
from inboxlens.sources.storage import list_names, materialize, new_run_path, path_fingerprint, work_path
from inboxlens.sources.tables import table_path

CLEAN_COLUMNS = ("email_id", "label", "subject", "body_raw", "clean_text")
REPORT = "month_start date, rows long, dropped_empty long, dropped_known long, dropped_repeated long, added long, table_rows long"


def added_months(spark: SparkSession, table: str) -> list[dict]:
    """What was recorded for each month that the clean table holds, in the order they were added."""
    names = [name for name in list_names(spark, f"{table}/months") if name.endswith(".json")]
    return sorted((committed(spark, f"{table}/months/{name}") for name in names), key=lambda month: month["table_rows"] * 10_000 + month["number"])


def clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean table at ``table``: the rows of all months that were added completely."""
    months = added_months(spark, table)
    if not months:
        return spark.createDataFrame([], "email_id long, label int, subject string, body_raw string, clean_text string, text_key binary")
    return spark.read.parquet(*(month["folder"] for month in months))


def add_month(spark: SparkSession, mail: DataFrame, month: datetime.date, table: str) -> dict:
    """Cleans one month's mail and adds the texts that the table at ``table`` lacks.

    Only this month's mail is cleaned; earlier mail is known by the digests of its texts.  The
    new rows count from the moment that the month's record is in place, so a stop before that
    adds nothing, and a repetition adds nothing twice.
    """
    run = new_run_path(spark, "clean-month")
    cleaned = CL.cleaned_corpus(mail, extra=()).withColumn("text_key", CL.text_key())
    cleaned = materialize(cleaned.select(*CLEAN_COLUMNS, "text_key"), f"{run}/cleaned")
    firsts = CL.non_empty(cleaned).groupBy("text_key").agg(F.min("email_id").alias("email_id"), F.count("*").alias("copies"))
    known = clean_table(spark, table).select("text_key", F.lit(True).alias("known"))
    firsts = materialize(firsts.join(known, "text_key", "left").withColumn("known", F.coalesce("known", F.lit(False))), f"{run}/firsts")

    folder = f"{table}/rows/{month}-{uuid.uuid4().hex[:12]}"
    cleaned.join(firsts.where("not known").select("email_id", "text_key"), ["email_id", "text_key"], "left_semi").write.parquet(folder)
    texts = firsts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("copies"))), F.lit(0)).alias("known"),
        F.count_if(~F.col("known")).alias("added"),
    ).first()
    rows, before = cleaned.count(), added_months(spark, table)
    return commit(spark, f"{table}/months/{month}.json", {
        "month_start": month.isoformat(), "rows": rows, "dropped_empty": rows - texts.filled, "dropped_known": texts.known,
        "dropped_repeated": texts.filled - texts.known - texts.added, "added": texts.added,
        "table_rows": texts.added + (before[-1]["table_rows"] if before else 0), "number": len(before), "folder": folder,
    })


def update_clean_table(spark: SparkSession, mail: DataFrame, table: str) -> DataFrame:
    """Adds all months of ``mail`` that the clean table at ``table`` lacks, earliest first.

    A month is the UTC calendar month of ``received_at``, the landing time, so a month is
    complete once it is over.  Returns one row for each month added so far: its rows, those
    dropped because their text is empty, was in the table before, or is repeated within the
    month, those added, and the size of the table afterwards.  One job must run at a time.
    """
    done = {month["month_start"] for month in added_months(spark, table)}
    months = sorted(row.month for row in mail.select(utc_month("received_at").alias("month")).distinct().collect())
    for month in months:
        if month.isoformat() not in done:
            add_month(spark, mail.where(utc_month("received_at") == F.lit(month)), month, table)
    names = [field.split()[0] for field in REPORT.split(", ")]
    rows = [(datetime.date.fromisoformat(month["month_start"]), *(month[name] for name in names[1:])) for month in added_months(spark, table)]
    return spark.createDataFrame(rows, REPORT)


def monthly_corpus_update(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Brings the clean table kept for this corpus up to date and reports each month."""
    if table is None:
        key = hashlib.sha256(path_fingerprint(spark, table_path(data_dir, "mail_corpus")).encode()).hexdigest()[:24]
        table = work_path(spark, "clean-by-month", key)
    return update_clean_table(spark, corpus(spark, data_dir), table)
