"""Building blocks the named jobs share: the corpus, its cleaned rows and survivors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.functions.structural import FEATURES, feature_columns
from inboxlens.operators import cleaning as CL
from inboxlens.sources.storage import materialize, new_run_path
from inboxlens.sources.tables import read_table

CORPUS = "mail_corpus"
REQUIRED_COLUMNS = ("sender", "receiver", "date", "subject", "body", "label", "urls")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS)


def cleaned(corpus_df: DataFrame, with_features: bool = False, extra=()) -> DataFrame:
    """Every corpus row with filled text, clean_text and optionally the 18 features.

    Features are computed before de-duplication, on the same raw subject and body the
    survivor keeps, so the de-duplication shuffle carries 18 numbers instead of texts.
    """
    df = CL.cleaned_corpus(corpus_df, extra=extra)
    if with_features:
        df = df.select("*", *feature_columns("subject", "body_raw"))
    return df


def grouped_texts(corpus_df: DataFrame, columns=("label",), with_features: bool = False, extra=()) -> DataFrame:
    """``cleaning.text_groups`` of the corpus, whose cleaned rows are stored first.

    The mail is dealt out before it is cleaned: a file can be one single stretch to Spark, and
    one task would clean it all.
    """
    dealt = corpus_df.select(CL.ORDER_KEY, "label", "subject", "body", *extra).repartition(CL.ORDER_KEY)
    rows = CL.numbered_texts(cleaned(dealt, with_features, extra))
    rows = rows.select("_row", "_text_key", CL.ORDER_KEY, *columns, "clean_text")
    return CL.text_groups(materialize(rows, f"{new_run_path(corpus_df.sparkSession, 'texts')}/cleaned"), columns)


def survivors(
    corpus_df: DataFrame, columns=("label",), with_features: bool = False, extra=(), with_text: bool = True
) -> DataFrame:
    """The clean corpus: one row per distinct non-empty clean_text, the lowest email_id.

    Jobs that do not read ``clean_text`` leave it out, so that no text is shuffled.
    """
    cols = list(columns) + (list(FEATURES) if with_features else []) + list(extra)
    if not with_text:
        return CL.keep_first_rows(cleaned(corpus_df, with_features, extra), cols)
    return CL.non_empty(grouped_texts(corpus_df, cols, with_features, extra)).select(CL.ORDER_KEY, *cols, "clean_text")
