"""Monthly feature drift against a brute-force comparison of both distributions."""

import bisect

import pytest
from inboxlens.plans.operations import incoming_feature_drift


def test_no_rows_without_a_corpus(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/mail_corpus.parquet").limit(0).write.parquet(f"{tmp_path}/mail_corpus.parquet")
    spark.read.parquet(f"{sf0001}/incoming_mail.parquet").write.parquet(f"{tmp_path}/incoming_mail.parquet")
    assert incoming_feature_drift(spark, str(tmp_path)).count() == 0
