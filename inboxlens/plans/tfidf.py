"""TF-IDF jobs and the feature stage: terms, frequencies, vocabulary, weights, matrix."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.structural import FEATURES, feature_columns
from inboxlens.operators import assemble as AS
from inboxlens.operators import cleaning as CL
from inboxlens.operators import correlation as CR
from inboxlens.operators import tfidf as TF
from inboxlens.plans.common import corpus, survivors
from inboxlens.plans.features import feature_dictionary
from inboxlens.sources import models as MD
from inboxlens.sources.storage import (
    materialize,
    new_run_path,
    path_fingerprint,
    publish,
    work_path,
)
from inboxlens.sources.tables import read_table, table_path

STOP_WORDS = "stop_words"


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return TF.stop_word_list(read_table(spark, data_dir, STOP_WORDS))


@dataclass
class FeatureBuild:
    """The fitted feature pipeline of one corpus: stored survivors and vocabulary, and
    lazy term-frequency and weight tables over them."""

    survivors: DataFrame
    n_docs: int
    settings: TF.TfidfSettings
    tf: DataFrame | None
    vocab: DataFrame
    out: str

    @property
    def width(self) -> int:
        return AS.OFFSET + self.vocab_size

    @property
    def vocab_size(self) -> int:
        if not hasattr(self, "_vsize"):
            self._vsize = self.vocab.count()
        return self._vsize

    @property
    def weights(self) -> DataFrame:
        """One row for each TF-IDF weight, with the email's label."""
        return TF.tfidf_weights(self.tf, self.vocab, carry=("label",), sublinear=self.settings.sublinear_tf)

    def matrix(self) -> DataFrame:
        """Each survivor's label, 18 features and TF-IDF entries (``tfidf``) in one row, written
        once under ``out`` and read back.

        Jobs that use the features several times (training vectors, feature means,
        contributions) then tokenize the texts once instead of once per use.
        """
        if not hasattr(self, "_matrix"):
            self._matrix = materialize(TF.with_tfidf(self.tf, self.vocab, self.settings.sublinear_tf), f"{self.out}/matrix")
        return self._matrix


def _term_frequencies(surv: DataFrame, stops: list[str], settings: TF.TfidfSettings) -> DataFrame:
    return TF.term_frequencies(surv, stops, carry=("label", *FEATURES), ngram_max=settings.ngram_max)


def build_features(spark: SparkSession, data_dir: str, out: str | None = None,
                   settings: TF.TfidfSettings | None = None, vocab_path: str | None = None) -> FeatureBuild:
    """Stores the survivors (label, clean_text, 18 features) and the vocabulary.

    With ``vocab_path`` the saved vocabulary and its settings are used as they are;
    otherwise a vocabulary is fitted on the survivors and stored.
    """
    out = out or new_run_path(spark, "features")
    surv = materialize(survivors(corpus(spark, data_dir), with_features=True), f"{out}/survivors")
    n_docs = surv.count()
    if vocab_path:
        vocab, settings = MD.load_vocabulary(spark, vocab_path)
        return FeatureBuild(surv, n_docs, settings, _term_frequencies(surv, settings.stop_words, settings), vocab, out)
    return _fitted_features(surv, n_docs, stop_words(spark, data_dir), settings or TF.TfidfSettings(), out)


def _fitted_features(surv: DataFrame, n_docs: int, stops: list[str], settings: TF.TfidfSettings, out: str) -> FeatureBuild:
    """Fits a vocabulary on stored survivors."""
    settings.stop_words, settings.n_docs = stops, n_docs
    tf = _term_frequencies(surv, stops, settings)
    vocab = materialize(TF.fit_vocabulary(TF.document_frequencies(tf, n_docs), n_docs, settings), f"{out}/vocabulary_fit")
    if vocab.limit(1).count() == 0:
        raise ValueError("the vocabulary is empty: no term meets the document-frequency bounds")
    return FeatureBuild(surv, n_docs, settings, tf, vocab, out)


def features_of_clean(clean: DataFrame, stops: list[str], out: str, settings: TF.TfidfSettings | None = None) -> FeatureBuild:
    """Features of a saved clean table, as ``clean_stage`` leaves it; nothing is cleaned again."""
    surv = clean.select("email_id", "label", "clean_text", *feature_columns("subject", "body_raw"))
    surv = materialize(surv, f"{out}/survivors")
    return _fitted_features(surv, surv.count(), stops, settings or TF.TfidfSettings(), out)


def save_features(fb: FeatureBuild) -> None:
    """Saves matrix and vocabulary beside the survivors, where ``load_features`` finds them."""
    fb.matrix()
    MD.save_vocabulary(fb.vocab, fb.settings, f"{fb.out}/model")


def load_features(spark: SparkSession, out: str) -> FeatureBuild:
    """The features saved under ``out``, without any text being read again."""
    vocab, settings = MD.load_vocabulary(spark, f"{out}/model")
    fb = FeatureBuild(spark.read.parquet(f"{out}/survivors"), settings.n_docs, settings, None, vocab, out)
    fb._matrix = spark.read.parquet(f"{out}/matrix")
    return fb


def model_registry_path(spark: SparkSession, data_dir: str, *parts: str,
                        settings: TF.TfidfSettings | None = None) -> str:
    """A folder for artifacts fitted on this corpus, keyed by its files and the settings."""
    settings = settings or TF.TfidfSettings()
    return work_path(spark, "models", _vocabulary_key(spark, data_dir, settings), *parts)


def _vocabulary_key(spark: SparkSession, data_dir: str, settings: TF.TfidfSettings) -> str:
    parts = [path_fingerprint(spark, table_path(data_dir, n)) for n in ("mail_corpus", STOP_WORDS)]
    parts.append(json.dumps({k: v for k, v in settings.to_dict().items() if k not in ("stop_words", "n_docs")}))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


def saved_vocabulary(spark: SparkSession, data_dir: str,
                     settings: TF.TfidfSettings | None = None) -> tuple[str, FeatureBuild | None]:
    """Where the vocabulary fitted on this corpus is kept; fitted and saved on first use.

    When this call fitted and published it, the feature build it came from is returned
    too, so the caller can go on without cleaning the corpus a second time.
    """
    settings = settings or TF.TfidfSettings()
    target = model_registry_path(spark, data_dir, "tfidf", settings=settings)
    if MD.has_vocabulary(spark, target):
        return target, None
    staging = new_run_path(spark, "tfidf_fit")
    fb = build_features(spark, data_dir, staging, settings)
    MD.save_vocabulary(fb.vocab, fb.settings, f"{staging}/model")
    return target, (fb if publish(spark, f"{staging}/model", target) else None)


def saved_vocabulary_path(spark: SparkSession, data_dir: str, settings: TF.TfidfSettings | None = None) -> str:
    """Where the vocabulary fitted on this corpus is kept; fitted and saved on first use."""
    return saved_vocabulary(spark, data_dir, settings)[0]


def features_with_saved_vocabulary(spark: SparkSession, data_dir: str, out: str | None = None) -> FeatureBuild:
    """The corpus's features under its kept vocabulary (fitting it on first use)."""
    vocab_path, fb = saved_vocabulary(spark, data_dir)
    return fb or build_features(spark, data_dir, out or new_run_path(spark, "features"), vocab_path=vocab_path)


def email_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each survivor's terms: tokens without stop words, then their adjacent pairs."""
    surv = survivors(corpus(spark, data_dir), columns=())
    return surv.select("email_id", TF.terms("clean_text", stop_words(spark, data_dir)).alias("terms"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every term in every survivor, before vocabulary pruning."""
    tf = TF.term_frequencies(survivors(corpus(spark, data_dir), columns=()), stop_words(spark, data_dir))
    # With the bare column Spark would filter out empty lists first, and count all terms once more for that.
    return tf.select("email_id", F.inline(F.coalesce("terms", F.array())))


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: survivors containing it and its total count.

    The survivors are stored first, so that counting them does not clean the corpus again.
    """
    surv = materialize(survivors(corpus(spark, data_dir), columns=()), f"{new_run_path(spark, 'frequencies')}/survivors")
    return TF.document_frequencies(TF.term_frequencies(surv, stop_words(spark, data_dir)))


def tfidf_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vocabulary of the clean corpus, fitted and saved with its settings on first use.

    It is kept where ``tfidf_transform`` and the scoring jobs read it.  With ``out_dir`` a new
    one is fitted and saved under ``<out_dir>/model``.
    """
    if out_dir is None:
        return MD.load_vocabulary(spark, saved_vocabulary_path(spark, data_dir))[0]
    fb = build_features(spark, data_dir, out_dir)
    MD.save_vocabulary(fb.vocab, fb.settings, f"{fb.out}/model")
    return MD.load_vocabulary(spark, f"{fb.out}/model")[0]


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalized sublinear TF-IDF weight of each vocabulary term in each survivor."""
    return build_features(spark, data_dir).weights.select("email_id", "term_index", "weight")


def combine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined sparse matrix in long form, label beside each entry."""
    fb = build_features(spark, data_dir)
    return AS.combined_long(fb.survivors, fb.weights)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and widths of the structural, TF-IDF and combined matrices."""
    fb = build_features(spark, data_dir)
    return spark.createDataFrame(
        [(fb.n_docs, AS.OFFSET, fb.vocab_size, fb.width)],
        "rows bigint, structural_width int, tfidf_width int, combined_width int",
    )


def incoming_consented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consented arrival once (repeated deliveries are identical copies)."""
    inc = read_table(spark, data_dir, "incoming_mail").where(F.col("consent"))
    return inc.dropDuplicates(["arrival_id"])


def with_saved_tfidf(docs: DataFrame, model_path: str, key: str, carry=()) -> DataFrame:
    """Applies a saved vocabulary to documents with ``subject`` and ``body``; no refit.

    Returns ``key``, ``carry`` and the entries (``tfidf``) of each document.
    """
    vocab, settings = MD.load_vocabulary(docs.sparkSession, model_path)
    raw = F.concat(F.coalesce("subject", F.lit("")), F.lit(" . "), F.coalesce("body", F.lit("")))
    cleaned = CL.with_clean_text(docs.select(key, *carry, raw.alias("_raw")), "_raw")
    tf = TF.term_frequencies(cleaned, settings.stop_words, key=key, carry=carry, ngram_max=settings.ngram_max)
    return TF.with_tfidf(tf, vocab, settings.sublinear_tf)


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of newly arrived, consented emails under the vocabulary saved for the corpus."""
    model = saved_vocabulary_path(spark, data_dir)
    found = with_saved_tfidf(incoming_consented(spark, data_dir), model, "arrival_id")
    return found.select("arrival_id", F.inline("tfidf"))


def feature_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and saves both feature families of the clean corpus.

    Writes under ``<out>``: ``structural`` (label and 18 features), ``tfidf`` (long
    weights), ``model`` (vocabulary and settings), ``feature_dictionary``,
    ``correlations`` and ``combined`` (long matrix with labels).  Returns ``combined``.
    """
    fb = build_features(spark, data_dir, out_dir or new_run_path(spark, "feature_stage"))
    out = fb.out
    fb.survivors.select("email_id", "label", *FEATURES).write.parquet(f"{out}/structural")
    fb.weights.select("email_id", "term_index", "weight", "label").write.parquet(f"{out}/tfidf")
    MD.save_vocabulary(fb.vocab, fb.settings, f"{out}/model")
    feature_dictionary(spark).coalesce(1).write.parquet(f"{out}/feature_dictionary")
    CR.feature_label_corr(fb.survivors).coalesce(1).write.parquet(f"{out}/correlations")
    combined = AS.combined_long(fb.survivors, spark.read.parquet(f"{out}/tfidf"))
    return materialize(combined, f"{out}/combined")
