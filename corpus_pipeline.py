"""From raw documents to sampled token ids, in five stages on whole tables.

``STAGES`` lists the stages in order; each takes ``(spark, docs, data_dir)``.  All but the last
return the columns of ``documents``, so any of them can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import jobs
from inboxlens.llm.cotraining import scored_rows
from inboxlens.llm.decontaminate import find_contamination
from inboxlens.llm.ngram_join import ngram_jaccard_join
from inboxlens.llm.segmentation import encode_samples
from inboxlens.llm.surrogates import pseudonymize_documents
from inboxlens.sources.storage import materialize, new_run_path
from inboxlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the classifiers take for junk or toxic."""
    return scored_rows(docs, read_table(spark, data_dir, "labels")).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    copies = ngram_jaccard_join(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also an edited one."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data."""
    safe = pseudonymize_documents(docs, jobs.surrogate_key(spark))
    return safe.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples two distinct segmentations of each document into token ids."""
    return encode_samples(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark", drop_contaminated),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again."""
    folder, docs = new_run_path(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
