"""Token counts of texts, kept in a table so that no content is ever encoded twice.

The table holds ``tokenizer`` (a digest of the tokenizer's file and its library's version),
``content`` (a digest of the text) and ``n_tokens``.  Texts are joined to it by both digests;
only distinct contents that it lacks are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.stretches import Remembered, cut, is_byte_level, slices
from inboxlens.sources.storage import materialize, new_run_path, path_exists

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def tokenizer_digest(tokenizer_file: str) -> str:
    """Tells apart all that changes counts: the vocabulary file and the library that applies it."""
    library = "sentencepiece" if tokenizer_file.endswith(".model") else "tokenizers"
    with open(tokenizer_file, "rb") as file:
        found = hashlib.file_digest(file, "sha256")
    found.update(f"{library} {importlib.metadata.version(library)}".encode())
    return found.hexdigest()


def token_counter(tokenizer_file: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of whole texts, without begin, end or other added tokens."""
    if tokenizer_file.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=tokenizer_file)
        return lambda texts: [*map(len, pieces.encode(texts, num_threads=1))]

    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain = lambda texts: [*map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))]
    if not is_byte_level(tokenizer):
        return plain
    known = Remembered(plain)

    def counts(texts: list[str]) -> list[int]:
        split = [cut(text) for text in texts]
        known.learn({stretch for stretches in split for stretch in stretches})
        return [sum(map(known.__getitem__, stretches)) for stretches in split]

    return counts


def _encoder(tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_file)
        for part, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("content"), pa.array(count(texts), pa.int64())], ["content", "n_tokens"])

    return run


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """What the table at ``cache`` knows for one tokenizer: ``content, n_tokens``, each content once."""
    if not path_exists(spark, cache):
        return spark.createDataFrame([], CACHE_SCHEMA).select("content", "n_tokens")
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
    # Two jobs at once may both have added a content.
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, normalize: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Counts the tokens of every text of ``docs(doc_id, text)`` as ``doc_id, n_bytes, n_tokens``.

    ``normalize`` is applied to texts before they are measured, looked up and encoded; texts
    equal afterwards count as one content.  By default it changes nothing.  A null text counts
    as empty.  ``cache`` is a folder that all executors share; it is made on first use and only
    appended to, so a stopped run leaves right counts, if fewer.

    Repeated rows and ids come back as often as they came, a null ``doc_id`` included; other
    columns are ignored; an empty table gives an empty result.  Digests, not texts, are grouped
    and joined, so a text that a third of all rows share is no burden.  Texts are dealt out only
    if some are missing from the cache: by content and id, which spreads the copies.
    """
    spark, folder, tokenizer = docs.sparkSession, new_run_path(docs.sparkSession, "token-counts"), tokenizer_digest(tokenizer_file)
    texts = docs.select("doc_id", F.coalesce(normalize(F.col("text")), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    rows = materialize(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content"), f"{folder}/rows")

    contents = rows.groupBy("content").agg(F.min("doc_id").alias("holder"))
    contents = materialize(contents.join(stored_counts(spark, cache, tokenizer), "content", "left"), f"{folder}/contents")
    counts, missing = contents.where("n_tokens is not null").select("content", "n_tokens"), contents.where("n_tokens is null")
    if not missing.isEmpty():
        wanted = missing.select(F.col("content").alias("wanted"), "holder").hint("shuffle_hash")
        held = texts.join(wanted, (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
        encoded = held.select("content", "text").mapInArrow(_encoder(tokenizer_file), "content binary, n_tokens long")
        # A row that is repeated whole is held, and so encoded, more than once.
        encoded = materialize(encoded.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), f"{folder}/encoded")
        encoded.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache)
        counts = counts.union(encoded)
    return rows.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
