"""Saving and loading fitted artifacts: TF-IDF vocabularies with settings, and models.

A vocabulary is a Parquet table ``(term, term_index, df, total_tf, idf)`` next to a
``settings.json`` holding the n-gram range, document-frequency bounds, the stop list and
the number of fitted documents, so a later transform needs nothing else.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from inboxlens.operators.tfidf import TfidfSettings
from inboxlens.sources.storage import path_exists, read_text_file, write_text_file


def save_vocabulary(vocab: DataFrame, settings: TfidfSettings, path: str) -> None:
    vocab.coalesce(1).write.mode("errorifexists").parquet(f"{path}/vocabulary")
    write_text_file(vocab.sparkSession, f"{path}/settings.json", json.dumps(settings.to_dict()))


def load_vocabulary(spark: SparkSession, path: str) -> tuple[DataFrame, TfidfSettings]:
    settings = TfidfSettings.from_dict(json.loads(read_text_file(spark, f"{path}/settings.json")))
    return spark.read.parquet(f"{path}/vocabulary"), settings


def has_vocabulary(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/settings.json")
