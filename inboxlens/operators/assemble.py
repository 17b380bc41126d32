"""Combining structural features and TF-IDF weights into one sparse feature matrix.

The long form ``(email_id, feature_index, value, label)`` puts the 18 structural
features, rounded to 32-bit float and unscaled, at indices 0-17 and TF-IDF weights at
``18 + term_index``; zero entries are omitted.  For MLlib the same entries become one
sparse vector per email, built from sorted index and value arrays natively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.functions.structural import FEATURES

OFFSET = len(FEATURES)


def as_float32(c):
    return F.col(c).cast("float").cast("double") if isinstance(c, str) else c.cast("float").cast("double")


def structural_long(feats: DataFrame, key: str = "email_id", label: str = "label") -> DataFrame:
    """Non-zero structural entries as ``(key, feature_index, value, label)``."""
    pairs = F.array(
        *[F.struct(F.lit(i).alias("feature_index"), as_float32(f).alias("value")) for i, f in enumerate(FEATURES)]
    )
    return (
        feats.select(key, label, F.inline(pairs))
        .where(F.col("value") != 0)
        .select(key, "feature_index", "value", label)
    )


def tfidf_long(weights: DataFrame, key: str = "email_id", label: str = "label") -> DataFrame:
    return weights.where(F.col("weight") != 0).select(
        key, (F.col("term_index") + OFFSET).cast("int").alias("feature_index"),
        F.col("weight").alias("value"), label,
    )


def combined_long(feats: DataFrame, weights: DataFrame, key: str = "email_id", label: str = "label") -> DataFrame:
    """Structural and TF-IDF entries of every email in one long table."""
    return structural_long(feats, key, label).unionByName(tfidf_long(weights, key, label))


VECTOR_STRUCT = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def _eigenvectors(cov):
    """Eigenvalues and eigenvectors of a covariance matrix by Jacobi rotations.

    Each rotation is judged by the two variances it mixes, so directions of small variance
    come out as exactly as large ones, however far apart the features' units are.
    """
    import numpy as np

    cov, vecs = cov.copy(), np.eye(len(cov))
    for _ in range(60):
        turned = False
        for p in range(len(cov)):
            for q in range(p + 1, len(cov)):
                if abs(cov[p, q]) <= 1e-15 * np.sqrt(abs(cov[p, p] * cov[q, q])):
                    continue
                turned = True
                angle = 0.5 * np.arctan2(2 * cov[p, q], cov[q, q] - cov[p, p])
                if abs(angle) > np.pi / 4:
                    angle -= np.sign(angle) * np.pi / 2
                c, s = np.cos(angle), np.sin(angle)
                turn = np.array([[c, s], [-s, c]])
                cov[:, [p, q]] = cov[:, [p, q]] @ turn
                cov[[p, q], :] = turn.T @ cov[[p, q], :]
                cov[p, q] = cov[q, p] = 0.0
                vecs[:, [p, q]] = vecs[:, [p, q]] @ turn
        if not turned:
            break
    return np.diag(cov), vecs


def structural_basis(feats: DataFrame, dependence: float = 1e-10) -> list[list[float]]:
    """An orthonormal basis of the 18 structural features for model fitting.

    The columns are the eigenvectors of the features' covariance (float32 values), so the
    features expressed in this basis are uncorrelated.  The covariance comes from two
    passes of MLlib's vector statistics (variances, then correlations), each an
    aggregation of 18-wide vectors with partial results per task.  A direction
    whose variance is below ``dependence`` times what it would be if the features were
    uncorrelated is a constant combination (two identical features, say).  Such directions
    are left out, since the intercept absorbs them and their optimal weight is zero.  The
    test has no units: very long bodies do not remove the small ratios.

    Returned as ``basis[j][i]``: the weight of original feature ``j`` in direction ``i``.
    Because the basis is orthonormal, the L2 penalty, the optimum and every prediction
    are the same as in the original features; only the optimizer's conditioning changes.
    """
    import numpy as np
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation, Summarizer

    k = len(FEATURES)
    v = feats.select(array_to_vector(F.array(*[as_float32(f) for f in FEATURES])).alias("v"))
    stats = v.select(Summarizer.metrics("count", "variance").summary(F.col("v")).alias("s")).first()["s"]
    if stats["count"] < 2:
        return [[1.0 if i == j else 0.0 for i in range(k)] for j in range(k)]
    std = np.sqrt(np.clip(np.nan_to_num(stats["variance"].toArray()), 0.0, None))
    corr = np.nan_to_num(Correlation.corr(v, "v").first()[0].toArray())
    cov = corr * np.outer(std, std)
    lam, vecs = _eigenvectors(cov)
    apart = (vecs**2 * (std**2)[:, None]).sum(0)
    keep = [i for i in range(k) if lam[i] > dependence * apart[i]]
    return [[float(vecs[j, i]) for i in keep] for j in range(k)]


def _rotated_entries(basis: list[list[float]]):
    """``(index, value)`` entries of the structural features in ``basis``."""
    out = []
    for i in range(len(basis[0]) if basis else 0):
        terms = [F.lit(basis[j][i]) * as_float32(f) for j, f in enumerate(FEATURES) if basis[j][i] != 0.0]
        value = terms[0]
        for t in terms[1:]:
            value = value + t
        out.append(F.struct(F.lit(i).alias("feature_index"), value.alias("value")))
    return out


def original_coefficients(coefficients, basis: list[list[float]] | None) -> list[float]:
    """Coefficients of a model fitted in ``basis``, expressed per original feature."""
    coef = [float(c) for c in coefficients]
    if basis is None:
        return coef
    kept = len(basis[0]) if basis else 0
    structural = [sum(basis[j][i] * coef[i] for i in range(kept)) for j in range(len(FEATURES))]
    return structural + coef[OFFSET:]


def sparse_vector_rows(feats: DataFrame, weights: DataFrame | str, width: int, key: str = "email_id",
                       carry=("label",), basis: list[list[float]] | None = None) -> DataFrame:
    """One row per email of ``feats`` with all its entries as a sparse-vector struct.

    The struct has the storage layout of MLlib's vector type, so a Parquet table of it
    reads back as vectors (see ``read_vectors``).  With ``basis`` (see
    ``structural_basis``) the structural entries are given in that basis, at indices
    ``0 .. len(basis[0]) - 1``.

    ``weights`` names the column of ``feats`` that holds each email's own TF-IDF entries (see
    ``tfidf.with_tfidf``); nothing is shuffled then.  Entries in a long table of their own are
    gathered per email and joined.  Emails without entries get a zero vector.
    """
    entry = "struct<feature_index:int,value:double>"
    if isinstance(weights, str):
        own = F.col(weights)
    else:
        gathered = F.array_sort(F.collect_list(F.struct("term_index", "weight"))).alias("_t")
        feats, own = feats.join(weights.groupBy(key).agg(gathered), key, "left"), F.col("_t")
    tfidf = F.transform(
        F.filter(own, lambda x: x["weight"] != 0),
        lambda x: F.struct((x["term_index"] + OFFSET).cast("int").alias("feature_index"), x["weight"].alias("value")),
    )
    entries = (
        _rotated_entries(basis) if basis is not None
        else [F.struct(F.lit(i).alias("feature_index"), as_float32(f).alias("value")) for i, f in enumerate(FEATURES)]
    )
    structural = F.filter(
        F.array(*entries).cast(f"array<{entry}>"),
        lambda x: x["value"] != 0,
    )
    entries_of = feats.select(key, *carry, F.concat(structural, F.coalesce(tfidf, F.array().cast(f"array<{entry}>"))).alias("_e"))
    vec = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).cast("int").alias("size"),
        F.col("_e.feature_index").alias("indices"),
        F.col("_e.value").alias("values"),
    )
    return entries_of.select(key, *carry, vec.alias("features"))


def write_vectors(vectors: DataFrame, path: str) -> None:
    vectors.write.mode("errorifexists").parquet(path)


def read_vectors(spark, path: str) -> DataFrame:
    """Reads a table written by ``write_vectors`` with ``features`` as MLlib vectors."""
    from pyspark.ml.linalg import VectorUDT

    raw = spark.read.parquet(path)
    fields = [
        T.StructField(f.name, VectorUDT() if f.name == "features" else f.dataType, f.nullable)
        for f in raw.schema.fields
    ]
    return spark.read.schema(T.StructType(fields)).parquet(path)
