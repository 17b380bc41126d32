"""Scores of a linear model and the features that moved them, one email at a time.

An email has few non-zero features, but each one that it lacks contributes too: minus its
coefficient times its mean.  Those contributions are the same for every email and are ranked
once, so an email is compared with no more of them than it has features of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    """Coefficients, training means and intercept over all features."""

    coefficients: np.ndarray
    means: np.ndarray
    intercept: float = 0.0
    absent: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.absent = np.argsort(-np.abs(self.coefficients * self.means), kind="stable")

    def probability(self, features: np.ndarray, values: np.ndarray) -> float:
        margin = self.intercept + float(self.coefficients[features] @ values)
        return float(0.5 * (1 + np.tanh(margin / 2)))

    def strongest(self, features: np.ndarray, values: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` features by |coefficient x (value - mean)|, ties by index, and these products.

        ``features`` and ``values`` are an email's non-zero entries.
        """
        others = self.absent[: top + len(features)]
        others = others[~np.isin(others, features)][:top]
        all_features = np.concatenate([features, others]).astype(np.int64)
        all_values = np.concatenate([values, np.zeros(len(others))])
        moved = self.coefficients[all_features] * (all_values - self.means[all_features])
        best = np.lexsort((all_features, -np.abs(moved)))[:top]
        return all_features[best], moved[best]


def strongest_features(vector: Column, model: LinearModel, top: int) -> Column:
    """An array of ``(feature_index, contribution)``, strongest first, from a sparse vector's struct."""

    @F.pandas_udf("feature_index array<int>, contribution array<double>")
    def explained(features: pd.Series, values: pd.Series) -> pd.DataFrame:
        rows = [model.strongest(np.asarray(f, np.int64), np.asarray(v, float), top) for f, v in zip(features, values)]
        return pd.DataFrame(rows, columns=["feature_index", "contribution"])

    found = explained(vector["indices"], vector["values"])
    return F.arrays_zip(found["feature_index"].alias("feature_index"), found["contribution"].alias("contribution"))
