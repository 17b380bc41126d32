"""How the baseline does on each quarter's mail when it has only seen earlier mail."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.structural import FEATURES
from inboxlens.functions.timeparts import utc_day
from inboxlens.operators import assemble as AS
from inboxlens.operators import evaluate as EV
from inboxlens.operators import tfidf as TF
from inboxlens.plans.common import corpus, survivors
from inboxlens.plans.tfidf import stop_words
from inboxlens.sources.storage import materialize, new_run_path

METRICS = ("accuracy", "precision", "recall", "f1", "false_positive_rate", "false_negative_rate")
SCHEMA = "quarter_start date, train_rows long, test_rows long, " + ", ".join(f"{name} double" for name in METRICS)
QUARTER = "quarter_start"


def _tested(clean: DataFrame, tf: DataFrame, by_quarter: DataFrame, quarter: date, train_rows: int, stops: list[str], out: str) -> tuple | None:
    """Metrics of one quarter, with vocabulary and model of the mail before it; None without a vocabulary."""
    earlier, seen = F.col(QUARTER) < F.lit(quarter), F.col(QUARTER) <= F.lit(quarter)
    settings = TF.TfidfSettings(stop_words=stops, n_docs=train_rows)
    if settings.max_df * train_rows < settings.min_df:
        return None
    sums = by_quarter.where(earlier).groupBy("term").agg(F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf"))
    vocab = materialize(TF.fit_vocabulary(sums, train_rows, settings), f"{out}/vocabulary")
    width = AS.OFFSET + vocab.count()
    if width == AS.OFFSET:
        return None
    carry = ("label", QUARTER)
    matrix = TF.with_tfidf(tf.where(seen), vocab, settings.sublinear_tf)
    basis = AS.structural_basis(clean.where(earlier))
    AS.write_vectors(AS.sparse_vector_rows(matrix, "tfidf", width, carry=carry, basis=basis), f"{out}/vectors")
    vectors = AS.read_vectors(clean.sparkSession, f"{out}/vectors")
    tested = EV.predict(EV.fit_logistic(vectors.where(earlier)), vectors.where(F.col(QUARTER) == F.lit(quarter)))
    columns = EV.metric_columns()
    return tuple(EV.confusion(tested).select(*(columns[name] for name in METRICS)).first())


def walk_forward_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row for each quarter (UTC, by ``received_at``) with labeled clean emails.

    Emails are cleaned and tokenized once.  Document frequencies are kept per quarter, so the
    vocabulary of any stretch of time is a sum over its quarters.  The metrics are null where
    the earlier mail lacks one of the labels or gives no vocabulary.
    """
    out = out_dir or new_run_path(spark, "walk_forward")
    clean = survivors(corpus(spark, data_dir), with_features=True, extra=("received_at",))
    clean = clean.where("label is not null and received_at is not null")
    clean = materialize(clean.withColumn(QUARTER, F.trunc(utc_day("received_at"), "quarter")), f"{out}/clean")
    stops = stop_words(spark, data_dir)
    tf = materialize(TF.term_frequencies(clean, stops, carry=("label", QUARTER, *FEATURES)), f"{out}/terms")
    by_quarter = materialize(TF.document_frequencies(tf, by=(QUARTER,)), f"{out}/frequencies")

    # One row for each quarter of the calendar that has mail.
    counts = clean.groupBy(QUARTER).agg(F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good")).orderBy(QUARTER).collect()

    def row(place: int) -> tuple:
        quarter, before = counts[place], counts[:place]
        bad, good = sum(c.bad for c in before), sum(c.good for c in before)
        tested = None
        if bad and good:
            tested = _tested(clean, tf, by_quarter, quarter[QUARTER], bad + good, stops, f"{out}/{quarter[QUARTER]}")
        return quarter[QUARTER], bad + good, quarter.bad + quarter.good, *(tested or [None] * len(METRICS))

    with ThreadPoolExecutor(4) as pool:  # the fits don't depend on one another
        return spark.createDataFrame(list(pool.map(row, range(len(counts)))), SCHEMA)
