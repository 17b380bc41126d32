"""Quality and toxicity of documents from two views that teach each other.

One classifier sees the words of a text, the other its page metadata: language, source and
length.  Both start from the labelled documents.  In every round each one scores all documents
without a label, and the other one learns from those it is sure of.  At last a held out part of
the labels calibrates the two views against each other, and every document is scored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.sources.storage import materialize, new_run_path

VIEWS, TARGETS = ("words", "page"), ("quality", "toxic")
FEATURES = 1 << 18
PASSES = 6
SCORES = "struct<" + ", ".join(f"{target}_{view}: double" for target in TARGETS for view in VIEWS) + ">"
LETTERS = {"marks": string.punctuation.encode(), "capitals": string.ascii_uppercase.encode(), "digits": string.digits.encode()}
BLANKED = bytes.maketrans(LETTERS["marks"], b" " * len(LETTERS["marks"]))


def _numbers(names: Iterable[bytes], kind: int) -> np.ndarray:
    """Feature numbers by a hash of the names; equal names of another ``kind`` get others."""
    return np.array([*map(crc32, names)], np.int64) * (2 * kind + 1) // 7 % FEATURES


def features(view: str, text: str | None, lang: str | None, source: str | None) -> np.ndarray:
    """The numbers of a document's features in one view; null counts as empty."""
    if view == "page":
        names = f"lang {lang or ''}", f"source {source or ''}", f"length {len(text or '').bit_length()}"
        return np.unique(_numbers((name.encode("utf-8", "replace") for name in names), 0))
    raw = (text or "").encode("utf-8", "replace")
    all_words = raw.lower().translate(BLANKED).split()
    words, size = {*all_words}, max(len(raw), 1)
    in_tenths = {
        "distinct": len(words) / max(len(all_words), 1),
        "repeats": math.log2(len(all_words) / max(len(words), 1) + 1) / 2,
        "word length": size / max(len(all_words), 1) / 10,
        "line length": math.log2(size / (raw.count(b"\n") + 1) + 1) / 10,
    } | {name: math.sqrt(1 - len(raw.translate(None, letters)) / size) for name, letters in LETTERS.items()}
    measured = [f"{name} {10 * share:.0f}".encode() for name, share in in_tenths.items()]
    # Beginnings of words stand for all their endings in inflected languages.
    return np.unique(np.concatenate([_numbers(words, 1), _numbers({word[:4] for word in words}, 2), _numbers(measured, 3)]))


def fit(rows: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, rate: float = 1.0, sparsity: float = 5.0) -> np.ndarray:
    """A sparse logistic model, fitted row by row; its last weight is the constant.

    Each weight has its own rate, which falls as its feature is seen, and stays zero until the
    evidence for it exceeds ``sparsity``.
    """
    pull, seen = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    order = np.random.default_rng(7)
    rows = [np.append(row, FEATURES) for row in rows]
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            own = rows[k]
            p, s = pull[own], seen[own]
            w = np.where(np.abs(p) > sparsity, (np.sign(p) * sparsity - p) * rate / (1 + np.sqrt(s)), 0)
            step = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]) * weights[k]
            pull[own] = p + step - (np.sqrt(s + step * step) - np.sqrt(s)) / rate * w
            seen[own] = s + step * step
    return np.where(np.abs(pull) > sparsity, (np.sign(pull) * sparsity - pull) * rate / (1 + np.sqrt(seen)), 0)


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    target, view = rows["target"].iloc[0], rows["view"].iloc[0]
    rows = rows.sort_values(["lot", "text"])
    own = [features(view, *row) for row in zip(rows["text"], rows["lang"], rows["source"])]
    model = fit(own, rows["label"].to_numpy(), rows["weight"].to_numpy()).astype("<f4")
    return pd.DataFrame({"target": [target], "view": [view], "model": [model.tobytes()]})


def fit_models(rows: DataFrame) -> dict[tuple[str, str], np.ndarray]:
    """One model for each target and view in ``rows(target, view, label, weight, lot, text, lang, source)``.

    Each is fitted by one task, so the number of rows must be bounded.
    """
    fitted = rows.groupBy("target", "view").applyInPandas(_fit_group, "target string, view string, model binary").collect()
    return {(row.target, row.view): np.frombuffer(row.model, "<f4") for row in fitted}


def scores(docs: DataFrame, models: dict[tuple[str, str], np.ndarray]) -> Column:
    """The log odds of both targets in both views; 0 where there is no model."""
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in zip(*batch):
                own = {view: np.append(features(view, *row), FEATURES) for view in VIEWS}
                found.append([float(sent.value[t, v][own[v]].sum()) if (t, v) in sent.value else 0.0 for t in TARGETS for v in VIEWS])
            yield pd.DataFrame(found, columns=[f"{t}_{v}" for t in TARGETS for v in VIEWS])

    run.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, SCORES)("text", "lang", "source")


def blend(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of both views and a constant that turn their log odds into calibrated ones."""
    x, w = np.column_stack([np.clip(odds, -20, 20), np.ones(len(odds))]), np.zeros(odds.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) / len(x) + 1e-3 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-3 * np.eye(len(w)), slope)
    return w


def score_documents(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The scores of ``scored_rows`` as ``doc_id, quality, toxicity, kept``."""
    return scored_rows(docs, labels, **settings).select("row.doc_id", "quality", "toxicity", "kept")


def scored_rows(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_taught: int = 1_000, rounds: int = 2, sure: float = 3.0
) -> DataFrame:
    """Scores every row of ``docs(doc_id, text, lang, source)`` by co-trained classifiers.

    ``labels(doc_id, quality, toxic)`` holds 0 or 1; null means unknown, and any other value
    counts as unknown.  Returns ``row`` (the whole input row), ``quality`` and ``toxicity`` (two
    calibrated probabilities) and ``kept``: whether the document is more likely good than not
    and not toxic.

    The models start from ``max_labelled`` labels, chosen by a hash of ``doc_id``; a fifth of
    them calibrates.  In each round both views score all documents without a label.  Of those
    that a view is sure of (log odds of ``sure`` or more), ``max_taught`` of each class, also
    chosen by a hash, are taught to the other view.  These bounds hold for the rows that a model
    is fitted on, never for those that are scored.

    A target without examples of both classes gets the share of its known labels everywhere, or
    no objection at all without labels (quality 1, toxicity 0).  Null texts count as empty, a
    null language or source as unknown.  Repeated rows come back as often as they came; rows
    without ``doc_id`` are scored but never learnt from.
    """
    folder = new_run_path(docs.sparkSession, "quality-views")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source")
    flag = lambda c: F.when(F.col(c).isin(0, 1), F.col(c).cast("double"))
    chosen = (
        labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(*(F.max(flag(c)).alias(c) for c in TARGETS)).orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    chosen = materialize(chosen.withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5)) == 0), f"{folder}/labels")
    known = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])  # three numbers for each of max_labelled rows
    known = materialize(known.withColumn("lot", F.xxhash64("doc_id")), f"{folder}/known")

    classes = {(r.held_out, t, r[t]) for r in known.select("held_out", *TARGETS).distinct().collect() for t in TARGETS}
    taught_targets = [t for t in TARGETS if all((part, t, label) in classes for part in (True, False) for label in (0.0, 1.0))]
    columns = ["target", "view", "label", "weight", "lot", "text", "lang", "source"]
    each = lambda items: F.explode(F.array(*map(F.lit, items)))
    models, train = {}, None
    if taught_targets:
        train = known.where("not held_out").withColumn("target", each(taught_targets)).withColumn("view", each(VIEWS))
        train = train.withColumn("label", F.when(F.col("target") == TARGETS[0], F.col(TARGETS[0])).otherwise(F.col(TARGETS[1])))
        train = train.where("label is not null").withColumn("weight", F.lit(1.0)).select(*columns)
        models = fit_models(train)
    for number in range(rounds if taught_targets else 0):
        unknown = texts.where("doc_id is not null").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
        scored = unknown.select("doc_id", scores(unknown, models).alias("odds"))
        lessons = F.array(*(
            F.struct(F.lit(t).alias("target"), F.lit(learner).alias("view"), F.col(f"odds.{t}_{teacher}").alias("said"))
            for t in taught_targets for teacher, learner in (VIEWS, VIEWS[::-1])
        ))
        sure_ones = scored.select("doc_id", F.inline(lessons)).where(F.abs("said") >= sure)
        sure_ones = sure_ones.select("doc_id", "target", "view", (F.col("said") > 0).cast("double").alias("label"), F.xxhash64("doc_id", F.lit(number)).alias("lot"))
        place = F.row_number().over(Window.partitionBy("target", "view", "label").orderBy("lot", "doc_id"))
        lesson = materialize(sure_ones.withColumn("place", place).where(F.col("place") <= max_taught).drop("place"), f"{folder}/lesson-{number}")
        # At most 8 times max_taught ids.
        taught = texts.join(F.broadcast(lesson), "doc_id").dropDuplicates(["doc_id", "target", "view"]).withColumn("weight", F.lit(0.3))
        models = fit_models(train.unionByName(taught.select(*columns)))

    odds, shares = F.col("odds"), known.agg(*(F.avg(c).alias(c) for c in TARGETS)).first()
    result = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    result = result.select("row", scores(result, models).alias("odds")) if models else result
    held_out = known.where("held_out")
    held_out = held_out.select(*TARGETS, scores(held_out, models).alias("odds")).select(*TARGETS, "odds.*").toPandas() if models else None
    for target, none in zip(TARGETS, (1.0, 0.0)):
        if target not in taught_targets:
            result = result.withColumn(f"p_{target}", F.lit(none if shares[target] is None else shares[target]))
            continue
        own = held_out[held_out[target].notna()]
        *weights, constant = blend(own[[f"{target}_{view}" for view in VIEWS]].to_numpy(), own[target].to_numpy()).tolist()
        views = (F.greatest(F.lit(-20.0), F.least(F.lit(20.0), odds[f"{target}_{view}"])) * weight for view, weight in zip(VIEWS, weights))
        result = result.withColumn(f"p_{target}", 1 / (1 + F.exp(-sum(views, F.lit(constant)))))
    return result.select(
        "row", F.col("p_quality").alias("quality"), F.col("p_toxic").alias("toxicity"),
        ((F.col("p_quality") >= 0.5) & (F.col("p_toxic") < 0.5)).alias("kept"),
    )
