"""Seeded uniform sampling without replacement, exact in size.

Each row copy gets a pseudo-random 63-bit key from the seed, the row's
content and the copy's index among identical rows, so the result depends
only on the seed and the rows, never on partitioning. The sample is the
``k`` smallest keys. Instead of a global sort, keys are counted per bucket of
their top bits (uniform, so buckets are balanced); the running count over the
small bucket table locates the bucket holding the k-th key, and only that
bucket is ranked.

Identical rows are first collapsed to (row, copies) with map-side
combining, so a row repeated a billion times does not land in one task;
copy indices are then regenerated in bounded chunks spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MASK = 0x7FFFFFFFFFFFFFFF
_CHUNK = 100_000


def exact_sample(df: DataFrame, seed: int, fraction: float | None = None, n: int | None = None) -> DataFrame:
    """Exactly ``n`` rows, or ``max(1, floor(rows * fraction))`` rows, of ``df``."""
    if (fraction is None) == (n is None):
        raise ValueError("give exactly one of fraction and n")
    cols = df.columns
    total = df.count()
    k = n if n is not None else max(1, math.floor(total * fraction))
    k = min(k, total)
    if k <= 0:
        return df.limit(0)
    bits = max(8, min(22, math.ceil(math.log2(max(total, 1) / 50_000)) if total > 50_000 else 8))

    collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = collapsed.select(
        *cols, "_copies",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / _CHUNK).cast("long"))).alias("_chunk"),
    ).repartition("_chunk", *cols)
    lo = F.col("_chunk") * _CHUNK + 1
    hi = F.least(F.col("_copies"), (F.col("_chunk") + 1) * _CHUNK)
    copies = chunks.select(*cols, F.explode(F.sequence(lo, hi)).alias("_i"))
    keyed = copies.select(
        *cols, F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_i")).bitwiseAND(F.lit(_MASK)).alias("_key")
    ).withColumn("_bucket", F.shiftright(F.col("_key"), 63 - bits))

    per_bucket = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    # At most 2^bits rows: a running total in one partition is cheap.
    run = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = per_bucket.select("_bucket", "_cnt", F.sum("_cnt").over(run).alias("_upto")).where(
        F.col("_upto") >= k
    ).orderBy("_bucket").limit(1).select(
        F.col("_bucket").alias("_edge"), (F.lit(k) - (F.col("_upto") - F.col("_cnt"))).alias("_need")
    )
    edge = F.broadcast(located)
    tagged = keyed.crossJoin(edge)
    below = tagged.where(F.col("_bucket") < F.col("_edge"))
    at = tagged.where(F.col("_bucket") == F.col("_edge"))
    ranked = at.withColumn("_r", F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_key", *[F.col(c).asc_nulls_first() for c in cols])
    )).where(F.col("_r") <= F.col("_need"))
    return below.select(*cols).unionByName(ranked.select(*cols))
