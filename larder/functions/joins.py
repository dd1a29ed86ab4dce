"""Join helpers that keep the large side from shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_present(big: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` found in both frames: the lookup an ingest run makes against the ledger.

    Pass ``keys`` as a written table: the planner then knows its size, sends a small
    one to every task and scans ``big`` in place, and shuffles both sides otherwise.
    """
    return big.select(key).join(keys.select(key), key, "left_semi").distinct()


def flag_membership(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: whether its ``key`` occurs in ``keys`` (exact match)."""
    marker = keys.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(marker, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
