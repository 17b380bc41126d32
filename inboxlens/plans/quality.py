"""Jobs that validate and profile the raw corpus.

Each ``*_SQL`` constant states in DuckDB SQL, over a view named ``mail_corpus``, what the
job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.operators import quality as Q
from inboxlens.plans.common import corpus

_STRIP = r"'^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$'"

LABEL_COUNTS_SQL = """
SELECT label, count(*) AS "rows" FROM mail_corpus WHERE label IS NOT NULL GROUP BY label
"""

LABEL_DOMAIN_CHECK_SQL = """
SELECT label, count(*) AS "rows" FROM mail_corpus
WHERE label IS NOT NULL AND label NOT IN (0, 1) GROUP BY label
"""

POSITIVE_PCT_SQL = """
SELECT round_even(100 * avg(label), 2) AS phishing_pct FROM mail_corpus
"""

DUPLICATE_ROWS_SQL = """
SELECT (SELECT count(*) FROM mail_corpus)
     - (SELECT count(*) FROM (SELECT DISTINCT sender, receiver, date, subject, body, label, urls
                              FROM mail_corpus)) AS duplicate_rows
"""

DUPLICATE_BODIES_SQL = """
SELECT (SELECT count(*) FROM mail_corpus)
     - (SELECT count(*) FROM (SELECT DISTINCT body FROM mail_corpus)) AS duplicate_bodies
"""

EMPTY_BODIES_SQL = f"""
SELECT count(*) AS empty_body_rows FROM mail_corpus
WHERE body IS NOT NULL AND length(regexp_replace(body, {_STRIP}, '', 'g')) = 0
"""

BODY_LENGTH_STATS_SQL = f"""
WITH l AS (SELECT length(regexp_replace(body, {_STRIP}, '', 'g')) AS n
           FROM mail_corpus WHERE body IS NOT NULL)
SELECT CAST(min(n) AS INTEGER) AS "min", CAST(floor(quantile_cont(n, 0.5)) AS INTEGER) AS median,
       round_even(avg(n), 1) AS mean, CAST(max(n) AS INTEGER) AS "max" FROM l
"""

LABEL_RATE_BY_FLAG_SQL = """
SELECT urls, round_even(avg(label), 3) AS label_rate, count(*) AS "rows"
FROM mail_corpus WHERE urls IS NOT NULL GROUP BY urls
"""

MISSING_PER_COLUMN_SQL = """
SELECT * FROM (VALUES
  ('message_id', 0, (SELECT count(*) FROM mail_corpus WHERE message_id IS NULL)),
  ('sender', 1, (SELECT count(*) FROM mail_corpus WHERE sender IS NULL)),
  ('receiver', 2, (SELECT count(*) FROM mail_corpus WHERE receiver IS NULL)),
  ('date', 3, (SELECT count(*) FROM mail_corpus WHERE date IS NULL)),
  ('subject', 4, (SELECT count(*) FROM mail_corpus WHERE subject IS NULL)),
  ('body', 5, (SELECT count(*) FROM mail_corpus WHERE body IS NULL)),
  ('label', 6, (SELECT count(*) FROM mail_corpus WHERE label IS NULL)),
  ('urls', 7, (SELECT count(*) FROM mail_corpus WHERE urls IS NULL)),
  ('received_at', 8, (SELECT count(*) FROM mail_corpus WHERE received_at IS NULL)),
  ('source_file', 9, (SELECT count(*) FROM mail_corpus WHERE source_file IS NULL))
) AS t("column", position, nulls)
"""


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the corpus has each of the seven required columns.

    Reads the schema only.  Raises ``SchemaError`` naming the missing columns when any
    is absent, so nothing downstream runs.
    """
    df = corpus(spark, data_dir)
    result = Q.schema_presence(df)
    Q.check_schema(df)
    return result


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the corpus (key column excluded)."""
    return Q.table_shape(corpus(spark, data_dir))


def label_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside {0, 1} with their counts; raises ``LabelDomainError`` if any."""
    df = corpus(spark, data_dir)
    Q.check_labels(df)
    return Q.invalid_labels(df)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.label_counts(corpus(spark, data_dir))


def positive_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.positive_pct(corpus(spark, data_dir))


def missing_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_per_column(corpus(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(corpus(spark, data_dir))


def duplicate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_bodies(corpus(spark, data_dir))


def empty_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.empty_bodies(corpus(spark, data_dir))


def body_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.body_length_stats(corpus(spark, data_dir))


def label_rate_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.label_rate_by_flag(corpus(spark, data_dir))
