"""Keyed one-way digests (HMAC-SHA-256) of columns, computed by Spark's own functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK = 64


def keyed_digest(spark: SparkSession, secret: str):
    """A function from a string column to its digest under ``secret``, in hexadecimal; null stays null.

    The secret reaches the tasks as the value of a scalar subquery, not as a literal, so query
    plans and the event log don't show it.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    pads = spark.createDataFrame([tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))], "inner binary, outer binary")
    inner, outer = (pads.select(name).scalar() for name in ("inner", "outer"))

    def digest(value: Column) -> Column:
        first = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
        return F.sha2(F.concat(outer, first), 256)

    return digest
