"""Cleaning operators: filling, cleaning, dropping empties and keep-first de-duplication.

De-duplication keeps, per distinct ``clean_text``, the row with the lowest ``email_id``.
It is an aggregation by the text's digest, not a window: partial aggregation runs before
the shuffle, so a text shared by a third of the corpus collapses to one row per map task
instead of landing whole in one reduce task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions import text as TX

ORDER_KEY = "email_id"


def with_clean_text(df: DataFrame, raw, out: str = "clean_text") -> DataFrame:
    """Adds ``out``, the cleaned form of the raw text column ``raw``.

    The steps are staged in separate projections so that the markup removal feeding the
    Python step is computed once per row, not once per reference.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    staged = df.withColumn("_guard", TX.has_markup(raw)).withColumn(
        "_pre", F.when(F.col("_guard"), TX.remove_markup(raw)).otherwise(raw)
    )
    staged = staged.withColumn("_dec", TX.decode_then_nfkd(F.col("_pre"), F.col("_guard")))
    t = TX.blank_nonprintable(F.col("_dec"))
    t = TX.mask_urls(t)
    t = TX.mask_emails_ascii(t)
    t = TX.collapse_whitespace(TX.blank_punctuation(F.lower(t)))
    return staged.withColumn(out, t).drop("_guard", "_pre", "_dec")


def cleaned_corpus(corpus: DataFrame, extra=("sender",)) -> DataFrame:
    """Every corpus row with filled subject and body, the raw body kept as ``body_raw``,
    and its ``clean_text`` computed from ``subject + ' . ' + body``."""
    keep = [c for c in extra if c in corpus.columns]
    filled = corpus.select(
        F.col(ORDER_KEY),
        F.col("label"),
        TX.fill_empty("subject").alias("subject"),
        TX.fill_empty("body").alias("body_raw"),
        *keep,
    )
    return with_clean_text(filled, F.concat(F.col("subject"), F.lit(" . "), F.col("body_raw")))


def non_empty(cleaned: DataFrame) -> DataFrame:
    """Rows with a non-empty clean_text (use on a stored table; see ``_text_groups``)."""
    return cleaned.where(F.length("clean_text") > 0)


def text_key(c="clean_text"):
    """A 32-byte SHA-256 digest of a (non-null) text.

    Grouping by it equals grouping by the text, up to a SHA-256 collision, and shuffles
    32 bytes per row instead of the text; jobs that report counts rather than texts
    group by it.
    """
    return F.unhex(F.sha2(F.col(c) if isinstance(c, str) else c, 256))


def _text_groups(cleaned: DataFrame, *aggs) -> DataFrame:
    """Groups every row by the digest of its clean_text and keeps the non-empty texts.

    The emptiness test is made on an aggregate of the group rather than on the row, so
    the optimizer cannot push it below the cleaning projection, which would evaluate the
    cleaning chain (and its Python step) a second time for the filter.
    """
    return (
        cleaned.groupBy(text_key().alias("_text_key"))
        .agg(*aggs, F.max(F.length("clean_text")).alias("_len"))
        .where(F.col("_len") > 0)
        .drop("_len")
    )


def keep_first_summary(cleaned: DataFrame) -> DataFrame:
    """One row per distinct non-empty clean_text: the first email, its label, the number
    of copies and whether the copies' non-null labels disagree."""
    return _text_groups(
        cleaned,
        F.min(ORDER_KEY).alias(ORDER_KEY),
        F.min_by("label", ORDER_KEY).alias("label"),
        F.count(F.lit(1)).alias("copies"),
        F.coalesce(F.min("label") != F.max("label"), F.lit(False)).alias("labels_differ"),
    ).select(ORDER_KEY, "label", "copies", "labels_differ")


def keep_first_rows(cleaned: DataFrame, columns=("label", "subject", "body_raw")) -> DataFrame:
    """The surviving rows without their texts: per distinct non-empty clean_text, the lowest
    email_id with its own values in ``columns``, even when copies carry other labels.

    The texts are never shuffled, only their digests (see ``text_groups`` for rows with texts).
    """
    cols = [c for c in columns if c in cleaned.columns]
    first = F.min_by(F.struct(F.col(ORDER_KEY), *[F.col(c) for c in cols]), ORDER_KEY).alias("_first")
    return _text_groups(cleaned, first).select(*[F.col(f"_first.{c}").alias(c) for c in [ORDER_KEY, *cols]])


def numbered_texts(cleaned: DataFrame) -> DataFrame:
    """``cleaned`` with the digest of each text and a number for each row, to be stored for ``text_groups``."""
    return cleaned.withColumn("_text_key", text_key()).withColumn("_row", F.monotonically_increasing_id())


def text_groups(stored: DataFrame, columns=("label",)) -> DataFrame:
    """One row per distinct clean_text, the empty text included: the number of copies and
    the lowest email_id with its own values in ``columns``.

    ``stored`` is a stored table of ``numbered_texts``.  Each text's first row is found by digest
    and number alone.  The texts then stream past these numbers, so no task sorts or holds them,
    however many a task is given.
    """
    cols = [c for c in columns if c in stored.columns]
    firsts = stored.groupBy("_text_key").agg(F.count(F.lit(1)).alias("copies"), F.min_by("_row", ORDER_KEY).alias("_row"))
    return stored.join(firsts.select("_row", "copies").hint("shuffle_hash"), "_row").select("clean_text", "copies", ORDER_KEY, *cols)


def funnel_from_groups(groups: DataFrame, is_empty=None) -> DataFrame:
    """The cleaning funnel from per-text groups (``copies`` and the first ``label``);
    ``is_empty`` tells the empty text's group (by default: ``clean_text`` is '')."""
    is_empty = F.length("clean_text") == 0 if is_empty is None else is_empty
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce(F.sum(F.when(is_empty, F.col("copies"))), F.lit(0)).cast("long").alias("dropped_empty"),
        F.coalesce(F.sum(F.when(~is_empty, F.col("copies") - 1)), F.lit(0)).cast("long").alias("dropped_duplicate"),
        F.count_if(~is_empty).cast("long").alias("final_rows"),
        F.bround(100 * F.avg(F.when(~is_empty, F.col("label"))), 1).alias("positive_pct"),
    )


def cleaning_funnel(cleaned: DataFrame) -> DataFrame:
    """One row: input, dropped-empty, dropped-duplicate and final counts, and the
    survivors' phishing share in percent to 1 decimal.  Empties go before duplicates.

    One grouping by the text's digest (the empty text is one group) feeds one global
    aggregate.
    """
    groups = cleaned.groupBy(text_key().alias("_text_key")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("label", ORDER_KEY).alias("label"),
        F.max(F.length("clean_text")).alias("_len"),
    )
    return funnel_from_groups(groups, F.col("_len") == 0)


def avg_tokens(cleaned: DataFrame) -> DataFrame:
    """Mean number of space-separated tokens per distinct non-empty clean_text (null when none)."""
    tokens = F.max(F.size(F.split("clean_text", " "))).alias("tokens")
    return _text_groups(cleaned, tokens).agg(F.avg("tokens").cast("double").alias("avg_tokens"))


def preview(cleaned: DataFrame, chars: int = 160) -> DataFrame:
    """The first ``chars`` characters of the non-empty text with the lowest email_id.

    That email is the first of its text too, so it survives de-duplication, which is not run.
    """
    start = F.when(F.length("clean_text") > 0, F.struct(ORDER_KEY, F.substring("clean_text", 1, chars).alias("preview")))
    return cleaned.agg(F.min(start).alias("_first")).where("_first is not null").select("_first.*")
