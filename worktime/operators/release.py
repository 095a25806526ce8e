"""Releasing the log outside the company with pseudonyms in place of account names."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECRET_SETTING = "worktime.pseudonym.secret"
SHORTEST_SECRET = 16


def pseudonym_secret(spark: SparkSession) -> str:
    """The configured secret; a missing or short one is an error, never replaced by a default."""
    secret = spark.conf.get(SECRET_SETTING, None) or spark.sparkContext.getConf().get(f"spark.{SECRET_SETTING}", None)
    if not secret or len(secret) < SHORTEST_SECRET:
        raise ValueError(f"set {SECRET_SETTING} to a secret of at least {SHORTEST_SECRET} characters")
    return secret


def pseudonymous_log(log: DataFrame, secret: str) -> DataFrame:
    """datetime, person, keyboard, mouse for every row of ``log``; NULL usernames stay NULL.

    ``person`` is the HMAC-SHA256 of the exact username under ``secret``, in hex.
    Without the secret nobody can test guesses.  A native expression would hold
    the secret as a literal, which query plans and event logs show; in this
    function it is part of the code sent to the tasks.  Only the names go to
    Python, each distinct one of a batch is hashed once, and nothing is shuffled.
    """

    @F.arrow_udf("string")
    def pseudonym(names: pa.Array) -> pa.Array:
        coded = pc.dictionary_encode(names)
        hashed = [hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for n in coded.dictionary.to_pylist()]
        return pa.array(hashed, pa.string()).take(coded.indices)

    return log.select("datetime", pseudonym("username").alias("person"), "keyboard", "mouse")
