"""Copies of the corpus that may leave the house: no mail address in them names a person."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions import text as TX
from inboxlens.functions.keyed import keyed_digest
from inboxlens.operators.senders import sender_address, with_segment
from inboxlens.plans.common import corpus
from inboxlens.sources.storage import materialize, new_run_path
from inboxlens.sources.tables import read_table

# Spark redacts the values of settings whose name contains "secret".
ADDRESS_SECRET = "spark.inboxlens.addressSecret"
DRAWN_SECRET = secrets.token_hex(32)


def pseudonymize_mail(mail: DataFrame, domains: DataFrame, secret: str) -> DataFrame:
    """Every email with keys in place of its addresses, and its subject and body masked.

    Equal addresses have equal keys in both columns, whatever their case and display names.
    Keys can only be tied to an address by someone who has ``secret``.
    """
    key = keyed_digest(mail.sparkSession, secret)
    masked = lambda name: TX.mask_emails(TX.mask_urls(name)).alias(name)
    return with_segment(mail, domains).select(
        "email_id", key(sender_address("sender")).alias("sender_key"), key(sender_address("receiver")).alias("receiver_key"),
        "segment", masked("subject"), masked("body"), "label", "urls",
    )


def pseudonymized_corpus(
    spark: SparkSession, data_dir: str, secret: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Saves a copy of the corpus for training elsewhere and returns it.

    Without ``secret``, the session's ``spark.inboxlens.addressSecret`` counts, and without
    that one drawn for this process, so that keys then differ from run to run.
    """
    secret = secret or spark.conf.get(ADDRESS_SECRET, None) or DRAWN_SECRET
    copy = pseudonymize_mail(corpus(spark, data_dir), read_table(spark, data_dir, "sender_domains"), secret)
    return materialize(copy, f"{out_dir or new_run_path(spark, 'pseudonymized_corpus')}/mail")
