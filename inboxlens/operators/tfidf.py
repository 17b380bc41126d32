"""Unigram-and-bigram TF-IDF over cleaned e-mail text, as DataFrame operators.

Layout: term frequencies are one row per document with its ``(term, tf)`` pairs in an array;
the fitted model is a vocabulary table ``(term, term_index, df, total_tf, idf)`` plus a few
settings.

Shuffles: a document's terms are counted, looked up and normalized within its own row, where
the document lies, so only document frequencies move.  They are summed within each batch of
documents first, so a term found in every email costs one row per batch, and no task holds the
terms of more than a bounded number of documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.patterns import WORDCHAR

TOKEN = WORDCHAR + "{2,}"
# Largest stop list accepted; it is inlined into the tokenizing expression.
MAX_STOP_WORDS = 100_000
# Documents whose terms are held as Python strings at a time.
COUNTED_TOGETHER = 256
# Documents for each task that sums document frequencies.
DOCS_PER_SUM = 10_000


@dataclass
class TfidfSettings:
    """Vectorizer settings stored with a fitted vocabulary."""

    min_df: float = 5
    max_df: float = 0.9
    max_features: int = 5000
    ngram_min: int = 1
    ngram_max: int = 2
    sublinear_tf: bool = True
    stop_words: list = field(default_factory=list)
    n_docs: int = 0

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, d: dict) -> "TfidfSettings":
        return cls(**d)


def stop_word_list(stop_df: DataFrame, column: str = "word") -> list[str]:
    """Distinct stop words, trimmed and lower-cased, nulls ignored, checked for size."""
    words = (
        stop_df.select(F.lower(F.trim(F.col(column))).alias("w"))
        .where(F.col("w").isNotNull() & (F.length("w") > 0))
        .distinct()
    )
    rows = words.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list longer than {MAX_STOP_WORDS} words")
    return sorted(r.w for r in rows)


def tokens(text) -> Column:
    """Runs of two or more letters, digits or '_' in lower-cased text, in order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def remove_stop_words(toks: Column, stop_words) -> Column:
    """Drops stop words, keeping order and repeats."""
    if not stop_words:
        return toks
    return F.filter(toks, lambda w: ~w.isin(*stop_words))


def with_bigrams(toks: Column) -> Column:
    """The tokens followed by each adjacent pair joined by one space."""
    n = F.size(toks)
    pairs = F.zip_with(
        F.slice(toks, F.lit(1), n - 1),
        F.slice(toks, F.lit(2), n - 1),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(n >= 2, F.concat(toks, pairs)).otherwise(toks)


def terms(text, stop_words, ngram_max: int = 2) -> Column:
    """Unigrams after stop-word removal, then bigrams of the remaining tokens."""
    kept = remove_stop_words(tokens(text), stop_words)
    return with_bigrams(kept) if ngram_max >= 2 else kept


def _ends(lists: pa.Array) -> np.ndarray:
    """0 and the end of each list among all the lists' values; a null list has none."""
    return np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))


def _entries(ends, **columns: pa.Array) -> pa.Array:
    """A list of structs for each document; ``ends`` as from ``_ends``."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _counted(toks: Column, stop_words, ngram_max: int) -> Column:
    """The ``(term, tf)`` pairs of each document's ``terms``, from its tokens."""
    stops = frozenset(stop_words)

    def count(documents: pa.Array) -> pa.Array:
        words, places = documents.flatten().to_numpy(zero_copy_only=False).tolist(), _ends(documents).tolist()
        ends, found, often = [0], [], []
        for start, end in zip(places, places[1:]):
            kept = [word for word in words[start:end] if word not in stops]
            counts = Counter(kept)
            if ngram_max >= 2:
                counts.update(map(" ".join, zip(kept, kept[1:])))
            found.extend(counts)
            often.extend(counts.values())
            ends.append(len(found))
        return _entries(ends, term=pa.array(found, pa.string()), tf=pa.array(often, pa.int64()))

    @F.arrow_udf("array<struct<term:string,tf:long>>")
    def counted(documents: pa.Array) -> pa.Array:
        starts = range(0, max(len(documents), 1), COUNTED_TOGETHER)
        return pa.concat_arrays([count(documents.slice(start, COUNTED_TOGETHER)) for start in starts])

    return counted(toks)


def term_frequencies(docs: DataFrame, stop_words, key: str = "email_id", text: str = "clean_text",
                     carry=(), ngram_max: int = 2) -> DataFrame:
    """``(key, *carry, terms)``: for each document an array of its ``(term, tf)`` pairs, each term once.

    Nothing is shuffled: ``docs`` has one row per document.
    """
    return docs.select(key, *carry, _counted(tokens(text), stop_words, ngram_max).alias("terms"))


def document_frequencies(tf: DataFrame, n_docs: int | None = None, by=()) -> DataFrame:
    """``(*by, term, df, total_tf)`` over all documents, before any pruning.

    Most pairs of words are rare, so a map task that summed all its documents would hold nearly
    every pair in them.  Batches are summed one at a time instead, and the number of tasks that
    add them up follows the number of documents (``n_docs``, counted when not given).
    """
    keys = [*by, "term"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column("terms")
            term, often = documents.flatten().flatten()
            owners = pc.list_parent_indices(documents)
            columns = {name: batch.column(name).take(owners) for name in by} | {"term": term.cast(pa.string()), "tf": often}
            sums = pa.table(columns).group_by(keys).aggregate([("tf", "count"), ("tf", "sum")])
            yield from sums.select([*keys, "tf_count", "tf_sum"]).rename_columns([*keys, "df", "total_tf"]).to_batches()

    schema = ", ".join([*(f"`{name}` {tf.schema[name].dataType.simpleString()}" for name in by), "term string, df long, total_tf long"])
    parts = max(1, math.ceil((tf.count() if n_docs is None else n_docs) / DOCS_PER_SUM))
    sums = tf.select(*by, "terms").mapInArrow(summed, schema).repartition(parts, *keys)
    return sums.groupBy(*keys).agg(F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf"))


def _doc_count_bound(value: float, n_docs: int) -> float:
    return float(value) if isinstance(value, int) and not isinstance(value, bool) else float(value) * n_docs


def fit_vocabulary(dfs: DataFrame, n_docs: int, settings: TfidfSettings) -> DataFrame:
    """Prunes by document frequency, keeps the ``max_features`` most frequent terms (ties
    by term), indexes them alphabetically and attaches the smoothed idf.

    Raises when the document-frequency bounds cross or nothing survives.
    """
    lo = _doc_count_bound(settings.min_df, n_docs)
    hi = _doc_count_bound(settings.max_df, n_docs)
    if hi < lo:
        raise ValueError("max_df corresponds to fewer documents than min_df")
    kept = dfs.where((F.col("df") >= lo) & (F.col("df") <= hi))
    top = kept.orderBy(F.col("total_tf").desc(), F.col("term").asc()).limit(settings.max_features)
    # At most max_features rows remain, so one ordered window over them is bounded.
    vocab = top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        F.col("df").cast("long").alias("df"),
        "total_tf",
        (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"),
    )
    return vocab


def _known(terms: Column, vocabulary: list[str]) -> Column:
    """The ``(term_index, tf)`` pairs of the terms that stand in ``vocabulary``."""

    @F.arrow_udf("array<struct<term_index:int,tf:long>>")
    def known(documents: pa.Array) -> pa.Array:
        found, often = documents.flatten().flatten()
        places = pc.index_in(found.cast(pa.string()), value_set=pa.array(vocabulary, pa.string()))
        kept = places.is_valid()
        before = np.append(0, np.cumsum(kept.to_numpy(zero_copy_only=False)))
        return _entries(before[_ends(documents)], term_index=places.filter(kept), tf=often.filter(kept))

    return known(terms)


def with_tfidf(tf: DataFrame, vocab: DataFrame, sublinear: bool = True) -> DataFrame:
    """``tf`` with ``terms`` replaced by ``tfidf``: the document's ``(term_index, weight)`` pairs
    by index, L2-normalized (sublinear) tf x idf.

    Terms outside the vocabulary are dropped.  The vocabulary is small by construction: its
    terms go to the tasks with the look-up, its idf values as one broadcast row.
    """
    vocabulary = [row.term for row in vocab.select("term", "term_index").orderBy("term_index").collect()]
    by_index = F.array_sort(F.collect_list(F.struct("term_index", "idf")))
    idf = vocab.agg(by_index["idf"].alias("_idf"))
    others = [c for c in tf.columns if c != "terms"]

    def raw(entry: Column) -> Column:
        tfw = (1.0 + F.log(entry["tf"])) if sublinear else entry["tf"].cast("double")
        return F.struct(entry["term_index"].alias("term_index"), (tfw * F.get("_idf", entry["term_index"])).alias("raw"))

    found = tf.select(*others, _known(F.col("terms"), vocabulary).alias("_found")).crossJoin(F.broadcast(idf))
    found = found.select(*others, F.array_sort(F.transform("_found", raw)).alias("_raw"))
    norm = F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda total, entry: total + entry["raw"] * entry["raw"]))
    # The norm is repeated beside the entries so that it is worked out once, not for each of them.
    weights = F.zip_with("_raw", F.array_repeat(norm, F.size("_raw")), lambda entry, whole: F.struct(
        entry["term_index"].alias("term_index"), (entry["raw"] / whole).alias("weight")))
    return found.select(*others, weights.alias("tfidf"))


def tfidf_weights(tf: DataFrame, vocab: DataFrame, key: str = "email_id", carry=(), sublinear: bool = True) -> DataFrame:
    """``(key, *carry, term_index, weight)``: the entries of ``with_tfidf``, one in each row.

    A document without vocabulary terms gets no rows.
    """
    return with_tfidf(tf.select(key, *carry, "terms"), vocab, sublinear).select(key, *carry, F.inline("tfidf"))
