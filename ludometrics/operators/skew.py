"""Joins that stay balanced when one key holds a large share of the rows.

A key is hot when it holds more than ``share`` of the big side's rows; there
are at most ``1 / share`` such keys, so their list has a proven size bound
and is broadcast. Rows of hot keys on the big side are spread over
``salts`` sub-keys by a hash of the row; the matching small-side rows are
replicated once per sub-key. Cold keys keep sub-key 0 and are not
replicated, so the small side grows only by the hot keys' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001
SALTS = 64


def hot_keys(big: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding more than ``share`` of ``big``'s rows (at most ``1 / share`` of them)."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = big.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("_n") > F.col("_total") * F.lit(share)).select(
        key, F.lit(True).alias("_hot"))


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, share: float = HOT_SHARE,
                   salts: int = SALTS) -> DataFrame:
    """Inner equi-join on ``key`` that splits hot keys of ``big`` over several tasks."""
    hot = F.broadcast(hot_keys(big, key, share))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0).cast("long"))
    ).drop("_hot")
    fanned_small = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
                  .otherwise(F.array(F.lit(0).cast("long")))),
    ).drop("_hot")
    return salted_big.join(fanned_small, [key, "_salt"]).drop("_salt")
