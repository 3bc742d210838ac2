"""A copy of the log for people who may not see tokens or trace clients."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_VALUE = r"(?i)([?&]token=)[^&#]*"


def redact_tokens(url: Column) -> Column:
    """Replace the value of every query key `token`, in any letter case, by REDACTED; nothing is decoded."""
    return F.regexp_replace(url, TOKEN_VALUE, "$1REDACTED")


def pseudonyms(ip_hash: Column, secret: str) -> Column:
    """Another hash for each client, which can't be had from an address without the secret; NULL and '' stay.

    As a literal in a Spark expression the secret would show in plans and
    event logs, so the hashing is done by a Python function that holds it.
    """

    @F.pandas_udf("string")
    def pseudonym(hashes: pd.Series) -> pd.Series:
        known = {h: hashlib.sha256((secret + h).encode()).hexdigest()[:16] if h else h for h in hashes.unique()}
        return hashes.map(known)

    return pseudonym(ip_hash)


def shareable_log(logs: DataFrame, secret: str) -> DataFrame:
    """All rows and columns of the log, without access tokens and with pseudonyms for clients."""
    return logs.withColumns(
        {"url_path": redact_tokens(F.col("url_path")), "referer": redact_tokens(F.col("referer")), "ip_hash": pseudonyms(F.col("ip_hash"), secret)}
    )
