"""Exact ranks and order statistics without a single-partition window.

``percent_rank().over(Window.orderBy(...))`` moves every row into one task.
Here values are first collapsed to (value, count): ties, such as the many
players with a lifetime value of 0, become one row. Distinct values are then
put into ordered buckets by a fixed monotone function of the value, so equal
values always share a bucket. Bucket totals form a small table (its size is
bounded by the bucket function, not by the data) whose running sums give
each bucket's offset; ranks inside a bucket come from a window partitioned by
bucket. The result is exact and every step is distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per decade of magnitude. Money values span at most 28 decades at
# the money scale, so there are fewer than 2 * 28 * 512 + 1 buckets.
BUCKETS_PER_DECADE = 512


def magnitude_bucket(value: Column) -> Column:
    """A bucket id that never decreases as ``value`` grows.

    Positive values are bucketed by ``floor(log10(v) * k)``, negative values
    by the mirror image and 0 (and NULL) get bucket 0. ``log10`` on the JVM is
    semi-monotonic, so the mapping preserves order.
    """
    v = value.cast("double")
    k = F.lit(BUCKETS_PER_DECADE)
    pos = F.lit(1_000_000) + F.floor(F.log10(v) * k)
    neg = F.lit(-1_000_000) - F.floor(F.log10(-v) * k)
    return F.when(v > 0, pos).when(v < 0, neg).otherwise(F.lit(0)).cast("long")


def value_ranks(df: DataFrame, value_col: str, weight_col: str | None = None) -> DataFrame:
    """Per distinct non-null value: ``cnt``, ``below`` and ``above`` row counts.

    ``below`` counts rows with a strictly smaller value and ``above`` rows with a
    strictly larger one (weighted by ``weight_col`` when given), plus ``n``,
    the total, and ``value_total``, the sum of the value over its rows. NULL
    values are left out.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    collapsed = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(F.col(value_col).alias("value"))
        .agg(F.sum(w).cast("long").alias("cnt"), F.sum(F.col(value_col)).alias("value_total"))
        .withColumn("bucket", magnitude_bucket(F.col("value")))
    )
    per_bucket = collapsed.groupBy("bucket").agg(F.sum("cnt").alias("bucket_cnt"))
    # Small by construction: one row per bucket id.
    ordered = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("bucket_cnt").over(ordered), F.lit(0)).alias("bucket_offset"),
        F.sum("bucket_cnt").over(Window.partitionBy()).alias("n"),
    )
    inside = Window.partitionBy("bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = collapsed.withColumn("below_in_bucket", F.coalesce(F.sum("cnt").over(inside), F.lit(0)))
    out = ranked.join(F.broadcast(offsets), "bucket")
    below = (F.col("bucket_offset") + F.col("below_in_bucket")).cast("long")
    return out.select(
        "value",
        "cnt",
        "value_total",
        below.alias("below"),
        (F.col("n") - below - F.col("cnt")).cast("long").alias("above"),
        F.col("n").cast("long").alias("n"),
    )


def exact_percentiles(df: DataFrame, value_col: str, qs: dict[str, float]) -> DataFrame:
    """One row with the exact interpolated percentile for each ``name: q``.

    Uses linear interpolation between order statistics at position
    ``q * (n - 1)`` (0-based, ascending), the common default of numerical
    libraries. NULL values are ignored; no rows give NULL cutoffs.
    """
    ranks = value_ranks(df, value_col)
    aggs = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("n") - 1)
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("below") <= lo_i) & (lo_i < F.col("below") + F.col("cnt"))
        covers_hi = (F.col("below") <= hi_i) & (hi_i < F.col("below") + F.col("cnt"))
        aggs += [
            F.max(F.when(covers_lo, F.col("value").cast("double"))).alias(f"{name}__lo"),
            F.max(F.when(covers_hi, F.col("value").cast("double"))).alias(f"{name}__hi"),
            F.max(pos - lo_i).alias(f"{name}__frac"),
        ]
    one = ranks.agg(*aggs)
    cols = []
    for name in qs:
        lo, hi, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__frac")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return one.select(cols)
