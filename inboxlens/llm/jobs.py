"""The operators applied to whole tables of a data folder, each as ``job(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import (
    alignment, binary_codes, chat_format, collocations, cotraining, decontaminate, ngram_join, segmentation, surrogates, token_counts,
    token_files, url_trust, warc,
)
from inboxlens.sources.storage import new_run_path, work_path
from inboxlens.sources.tables import read_table

ALLOWED_ADDRESSES = ("example.net/en/", "org/fr/")
BLOCKED_ADDRESSES = ("net/", "example.com/de/")
END_OF_DOCUMENT = 2
SURROGATE_KEY = "spark.inboxlens.surrogateKey"
DRAWN_KEY = secrets.token_hex(32)


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind surrogates: the one that the session names, else one drawn for this process."""
    return spark.conf.get(SURROGATE_KEY, None) or DRAWN_KEY


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered as training text."""
    return chat_format.format_chats(read_table(spark, data_dir, "conversations"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, for subword regularization."""
    return segmentation.encode_samples(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies by word shingles."""
    return ngram_join.ngram_jaccard_join(read_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by address rules and the reputation of its host."""
    return url_trust.judge_urls(read_table(spark, data_dir, "pages"), ALLOWED_ADDRESSES, BLOCKED_ADDRESSES)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or edited, with the alignment's score."""
    return decontaminate.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates of the same form."""
    return surrogates.pseudonymize_documents(read_table(spark, data_dir, "documents"), surrogate_key(spark))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and its group."""
    return binary_codes.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as packed token files, read back: place, length and checksum of each one's ids."""
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), new_run_path(spark, "token-files"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT
    )
    ids = token_files.read_token_files(spark, files)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality and toxicity, and whether it is fit for training."""
    return cotraining.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages as web archives, read back: each record's type, payload size and digest."""
    archives = warc.write_warc(read_table(spark, data_dir, "pages"), new_run_path(spark, "archives"))
    return warc.read_warc(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two to four words that each language uses as if they were one word."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of two tokenizers stand for each other in every document, and how usual that is."""
    aligned = alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Every document's token count, and whether it exceeds a context of ``limit`` tokens.

    Counts are kept for each data folder, so a later run encodes only what is new there.
    """
    cache = work_path(spark, "token-cache", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:24])
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
