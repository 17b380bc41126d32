"""From landed mail to a checked training matrix, in four stages that can be resumed.

Each stage reads only what the one before saved, writes to a folder of its own, and then leaves
a record in the run's folder.  A later run with the same folder goes on after the last record.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators import evaluate as EV
from inboxlens.operators import tfidf as TF
from inboxlens.plans import model as M
from inboxlens.plans import stages as ST
from inboxlens.plans import tfidf as PT
from inboxlens.sources.landing import commit, committed

COLUMNS = "position int, stage string, rows_in long, rows_out long, phishing_pct double, width int, accuracy double, f1 double"


def _counted(rows: DataFrame) -> dict:
    """Rows and the share of phishing among those with a label, in percent."""
    found = rows.agg(F.count("*").alias("rows_out"), F.bround(100 * F.avg("label"), 2).alias("phishing_pct")).first()
    return found.asDict()


def validate(mail: DataFrame, out: str) -> dict:
    """Checks columns and labels, and saves the mail with a quality report."""
    ST.save_validated(mail, out)
    return _counted(mail) | {"table": f"{out}/validated"}


def clean(mail: DataFrame, out: str) -> dict:
    """Saves the first email of each clean text."""
    return _counted(ST.save_clean(mail, out)) | {"table": f"{out}/clean"}


def features(cleaned: DataFrame, stop_words: DataFrame, out: str) -> dict:
    """Saves the matrix, its labels and the vocabulary."""
    build = PT.features_of_clean(cleaned, TF.stop_word_list(stop_words), out)
    PT.save_features(build)
    return _counted(build.survivors) | {"table": out, "width": build.width}


def baseline(spark: SparkSession, matrix: str) -> dict:
    """Cross-validates the baseline on the saved matrix."""
    build = PT.load_features(spark, matrix)
    held_out = EV.heldout_predictions(M.fold_data(M.model_data(spark, "", fb=build)))
    return _counted(build.survivors.where("label is not null")) | {"width": build.width} | EV.cross_validated_means(held_out).first().asDict()


def run_to_baseline(spark: SparkSession, landed: DataFrame, stop_words: DataFrame, run: str) -> DataFrame:
    """Takes landed mail through all four stages and returns a row for each.

    ``landed`` holds ``email_id`` and the required columns; ``run`` is the folder that keeps the
    records, one for each corpus.  A failed check raises an error, and no later stage starts.
    Returns ``position, stage, rows_in, rows_out, phishing_pct, width, accuracy, f1``.
    """
    read = lambda record: spark.read.parquet(record["table"])
    steps: list[tuple[str, Callable[[dict | None, str], dict]]] = [
        ("validate", lambda _, out: validate(landed, out)),
        ("clean", lambda before, out: clean(read(before), out)),
        ("features", lambda before, out: features(read(before), stop_words, out)),
        ("baseline", lambda before, out: baseline(spark, before["table"])),
    ]
    records: list[dict] = []
    for position, (stage, work) in enumerate(steps):
        marker, before = f"{run}/{position}-{stage}.json", records[-1] if records else None
        record = committed(spark, marker)
        if record is None:
            found = work(before, f"{run}/{stage}-{uuid.uuid4().hex[:12]}")
            record = commit(spark, marker, {"position": position, "stage": stage, "rows_in": before["rows_out"] if before else found["rows_out"]} | found)
        records.append(record)
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(record.get(name) for name in names) for record in records], COLUMNS)
