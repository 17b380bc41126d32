"""The stage jobs: validate, clean and build features, each saving its tables.

Outputs go to ``out_dir`` when given, else to a fresh run folder under the shared
``spark.checkpoint.dir``.  Every stage reads its input lazily and writes only after its
checks pass.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators import cleaning as CL
from inboxlens.operators import quality as Q
from inboxlens.plans.common import corpus, grouped_texts
from inboxlens.sources.storage import materialize, new_run_path, write_text_file


def validate_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gates the raw corpus on schema and labels, saves it unchanged with a quality report.

    Writes ``<out>/validated`` (Parquet, all rows and columns as read) and
    ``<out>/quality_report`` (JSON, one record).  Nothing is written when a check fails.
    Returns the one-row report.
    """
    return save_validated(corpus(spark, data_dir), out_dir or new_run_path(spark, "validate_stage"))


def save_validated(df: DataFrame, out: str) -> DataFrame:
    """Checks ``df`` and saves it under ``out`` with its quality report, which is returned."""
    Q.check_schema(df)
    Q.check_labels(df)
    report = Q.quality_report(df)
    df.write.mode("errorifexists").parquet(f"{out}/validated")
    report.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(
        f"{out}/quality_report"
    )
    return report


def clean_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fills, cleans, drops empty texts and keeps the first email per clean text.

    One cleaning pass feeds one grouping by clean_text, stored once; the clean table, the
    funnel (input, dropped empty, dropped duplicate, final), the survivors' phishing share
    and their mean token count all come from that stored grouping.  Writes
    ``<out>/clean`` (Parquet) and ``<out>/summary.json``; returns the clean table.
    """
    return save_clean(corpus(spark, data_dir), out_dir or new_run_path(spark, "clean_stage"))


def save_clean(df: DataFrame, out: str) -> DataFrame:
    """Cleans the mail ``df`` and saves the clean table and its summary under ``out``."""
    spark = df.sparkSession
    groups = materialize(grouped_texts(df, ("label", "subject", "body_raw")), f"{out}/text_groups")
    clean = groups.where(F.length("clean_text") > 0).select(
        "email_id", "label", "subject", "body_raw", "clean_text"
    )
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    funnel = CL.funnel_from_groups(groups).first().asDict()
    tokens = CL.avg_tokens(clean).first()["avg_tokens"]
    summary = {**funnel, "avg_tokens": tokens}
    write_text_file(spark, f"{out}/summary.json", json.dumps(summary, indent=2))
    return clean
