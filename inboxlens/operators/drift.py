"""How far the features of new mail have moved away from those of the corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.structural import FEATURES
from inboxlens.operators.ranking import exclusive_running_sums


def value_counts(feats: DataFrame, *keys: str) -> DataFrame:
    """How many rows have each value of each feature: ``(*keys, feature, value, emails)``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in FEATURES])
    return feats.select(*keys, F.inline(pairs)).groupBy(*keys, "feature", "value").agg(F.count("*").alias("emails"))


def feature_drift(known: DataFrame, new: DataFrame) -> DataFrame:
    """Compares each month of ``new`` with all of ``known``, feature by feature.

    Both hold the structural features, ``new`` also ``month_start``.  ``distance`` is the largest
    difference between the two shares of emails at or below a value, over all values.

    Emails are counted by value first; the shares then come from running sums over ranges of
    values, one column for each month, so no feature is sorted in one task.  No rows come back
    if either side is empty.
    """
    monthly = value_counts(new, "month_start")
    months = [row.month_start for row in monthly.select("month_start").distinct().orderBy("month_start").collect()]
    if not months:
        return known.sparkSession.createDataFrame([], "month_start date, feature string, arrivals long, corpus_mean double, incoming_mean double, distance double")
    count = lambda at: F.coalesce(F.sum(F.when(at, F.col("emails"))), F.lit(0))
    columns = {"corpus": F.col("month_start").isNull()} | {f"m{k}": F.col("month_start") == F.lit(month) for k, month in enumerate(months)}
    both = monthly.unionByName(value_counts(known).withColumn("month_start", F.lit(None).cast("date")))
    wide = both.groupBy("feature", "value").agg(*[count(at).alias(name) for name, at in columns.items()])
    sums = exclusive_running_sums(wide, ["feature"], "value", [*columns])

    share = lambda name: (F.col(f"{name}_before") + F.col(name)) / F.col(f"{name}_total")
    mean = lambda name: F.try_divide(F.sum(F.col("value") * F.col(name)), F.sum(name))
    found = sums.groupBy("feature").agg(
        F.first("corpus_total").alias("known"), mean("corpus").alias("corpus_mean"),
        *[F.struct(F.sum(name).alias("arrivals"), mean(name).alias("incoming_mean"), F.max(F.abs(share("corpus") - share(name))).alias("distance")).alias(name) for name in [*columns][1:]],
    ).where("known > 0")
    rows = [found.select(F.lit(month).alias("month_start"), "feature", f"m{k}.arrivals", "corpus_mean", f"m{k}.incoming_mean", f"m{k}.distance") for k, month in enumerate(months)]
    return reduce(DataFrame.union, rows)
