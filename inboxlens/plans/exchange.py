"""Jobs that land and exchange the corpus: one-time landing and the CSV round trip."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from inboxlens.plans.common import REQUIRED_COLUMNS, corpus
from inboxlens.sources import csvio
from inboxlens.sources.landing import land_once
from inboxlens.sources.storage import new_run_path, path_fingerprint, work_path
from inboxlens.sources.tables import table_path


def ingest_once(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The corpus landed once as a keyed table; later runs reuse it without reading.

    The default target is keyed by the source file's identity under the shared folder.
    """
    if target is None:
        key = hashlib.sha256(path_fingerprint(spark, table_path(data_dir, "mail_corpus")).encode()).hexdigest()[:24]
        target = work_path(spark, "landed", key)
    return land_once(spark, lambda: corpus(spark, data_dir), target)


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the key and the seven required columns as headed CSV and reads them back."""
    out = out_dir or new_run_path(spark, "csv_round_trip")
    cols = ["email_id", *REQUIRED_COLUMNS]
    csvio.write_csv(corpus(spark, data_dir).select(*cols), f"{out}/corpus_csv")
    return csvio.read_csv(spark, f"{out}/corpus_csv", cols, csvio.CORPUS_TYPES)
