"""Monetisation and retention metrics over the marts.

All ratios use ``try_divide`` semantics (NULL on a zero denominator). Money
stays decimal until the final ``report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.functions import MONEY, money_sum, ratio
from ludometrics.operators.ranking import value_ranks

# Genre benchmarks for day-N retention of casual puzzle games.
RETENTION_BENCHMARKS = {1: 0.30, 7: 0.10, 14: 0.06, 30: 0.04}

# Percent-rank cuts of the revenue concentration bands (upper bounds, exclusive).
CONCENTRATION_BANDS = [
    ("01_top_1pct", 0.01),
    ("02_top_5pct", 0.05),
    ("03_top_10pct", 0.10),
    ("04_top_50pct", 0.50),
]
BOTTOM_BAND = "05_bottom_50pct"


def _if_sum(cond, value) -> F.Column:
    """Sum of ``value`` over rows meeting ``cond``: 0 when rows exist but none match."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0).cast(MONEY))).cast(MONEY)


def arpdau_daily(daily: DataFrame, active_only: bool = False) -> DataFrame:
    """Per date: DAU, revenue and revenue per DAU.

    By default revenue counts every row of the date (ad or purchase revenue of
    players without gameplay that day included). ``active_only`` is the
    dashboard variant that keeps only rows with gameplay.
    """
    src = daily.where(F.col("is_active_today")) if active_only else daily
    agg = src.groupBy("event_date").agg(
        F.count_if(F.col("is_active_today")).alias("dau"),
        money_sum("total_revenue_usd").alias("revenue_usd"),
    )
    return agg.select("event_date", "dau", "revenue_usd", ratio(F.col("revenue_usd"), F.col("dau")).alias("arpdau_usd"))


def arpdau_pooled(daily: DataFrame) -> DataFrame:
    """All revenue over all active player-days, one row."""
    agg = daily.agg(
        money_sum("total_revenue_usd").alias("revenue_usd"),
        F.count_if(F.col("is_active_today")).alias("active_user_days"),
    )
    return agg.select("revenue_usd", "active_user_days",
                      ratio(F.col("revenue_usd"), F.col("active_user_days")).alias("arpdau_usd"))


def arpdau_mean_of_days(arpdau_by_day: DataFrame) -> DataFrame:
    """Unweighted mean of the daily ARPDAU values, one row."""
    return arpdau_by_day.agg(F.count("arpdau_usd").alias("days"), F.avg("arpdau_usd").alias("arpdau_usd"))


def arppu(players_df: DataFrame) -> DataFrame:
    """Purchase revenue per payer (ad revenue excluded), one row."""
    agg = players_df.agg(
        F.count_if(F.col("is_payer")).alias("payers"),
        _if_sum(F.col("is_payer"), F.col("total_iap_revenue_usd")).alias("iap_revenue_usd"),
    )
    return agg.select("payers", "iap_revenue_usd", ratio(F.col("iap_revenue_usd"), F.col("payers")).alias("arppu_usd"))


def paying_conversion(players_df: DataFrame) -> DataFrame:
    """Share of players who ever paid, one row."""
    agg = players_df.agg(F.count(F.lit(1)).alias("players"), F.count_if(F.col("is_payer")).alias("payers"))
    return agg.select("players", "payers", ratio(F.col("payers"), F.col("players")).alias("conversion_rate"))


def whale_share(df: DataFrame, amount: str, segment: str = "payer_segment") -> DataFrame:
    """Share of ``amount`` carried by rows labelled 'whale', one row."""
    agg = df.agg(
        _if_sum(F.col(segment) == "whale", F.col(amount)).alias("whale_iap_usd"),
        money_sum(amount).alias("iap_revenue_usd"),
    )
    return agg.select("whale_iap_usd", "iap_revenue_usd",
                      ratio(F.col("whale_iap_usd"), F.col("iap_revenue_usd")).alias("whale_share"))


def retention_at(cohorts: DataFrame, n: int) -> DataFrame:
    """Size-weighted day-``n`` retention over all cohorts, one row."""
    agg = cohorts.where(F.col("day_offset") == n).agg(
        F.sum("cohort_size").cast("long").alias("cohort_size_total"),
        F.sum("retained_users").cast("long").alias("retained_total"),
    )
    return agg.select(
        F.lit(n).cast("int").alias("day_offset"),
        "cohort_size_total",
        "retained_total",
        ratio(F.col("retained_total"), F.col("cohort_size_total")).alias("retention_rate"),
    )


def retention_curve(cohorts: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """Size-weighted retention per day offset, with both totals."""
    src = cohorts.where(F.col("day_offset").isin(offsets)) if offsets else cohorts
    agg = src.groupBy("day_offset").agg(
        F.sum("cohort_size").cast("long").alias("cohort_size_total"),
        F.sum("retained_users").cast("long").alias("retained_total"),
    )
    return agg.select("day_offset", "cohort_size_total", "retained_total",
                      ratio(F.col("retained_total"), F.col("cohort_size_total")).alias("retention_rate"))


def retention_vs_benchmark(spark: SparkSession, curve: DataFrame,
                           benchmarks: dict[int, float] | None = None) -> DataFrame:
    """Gap to benchmark retention in percentage points, one row per benchmark day."""
    bm = benchmarks or RETENTION_BENCHMARKS
    marks = spark.createDataFrame([(int(d), float(r)) for d, r in sorted(bm.items())],
                                  "day_offset int, benchmark_rate double")
    joined = F.broadcast(marks).join(curve.select("day_offset", "retention_rate"), "day_offset", "left")
    return joined.select(
        "day_offset",
        "retention_rate",
        "benchmark_rate",
        (F.lit(100.0) * (F.col("retention_rate") - F.col("benchmark_rate"))).alias("gap_pp"),
    )


def conditional_retention(spark: SparkSession, curve: DataFrame,
                          pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """Ratio of size-weighted retention at two offsets (not a probability)."""
    pairs = pairs or [(1, 7), (7, 30)]
    p = spark.createDataFrame(pairs, "from_offset int, to_offset int")
    rates = curve.select("day_offset", "retention_rate")
    a = rates.select(F.col("day_offset").alias("from_offset"), F.col("retention_rate").alias("from_rate"))
    b = rates.select(F.col("day_offset").alias("to_offset"), F.col("retention_rate").alias("to_rate"))
    out = F.broadcast(p).join(a, "from_offset", "left").join(b, "to_offset", "left")
    return out.select("from_offset", "to_offset", "from_rate", "to_rate",
                      F.try_divide(F.col("to_rate"), F.col("from_rate")).alias("ratio"))


def segment_summary(players_df: DataFrame) -> DataFrame:
    """Per payer segment: players, purchase revenue, mean and total LTV."""
    agg = players_df.groupBy("payer_segment").agg(
        F.count(F.lit(1)).alias("users"),
        money_sum("total_iap_revenue_usd").alias("iap_revenue_usd"),
        money_sum("ltv_usd").alias("total_ltv_usd"),
    )
    return agg.select("payer_segment", "users", "iap_revenue_usd",
                      ratio(F.col("total_ltv_usd"), F.col("users")).alias("avg_ltv_usd"), "total_ltv_usd")


def top_countries(players_df: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` countries by total LTV, ties by name; a top-k report."""
    agg = players_df.groupBy("country").agg(F.count(F.lit(1)).alias("users"), money_sum("ltv_usd").alias("total_ltv_usd"))
    return agg.orderBy(F.desc("total_ltv_usd"), F.asc("country")).limit(k)


def cohort_revenue(players_df: DataFrame, min_size: int = 50) -> DataFrame:
    """Per first-seen date: size, payers and total LTV, cohorts of ``min_size`` or more."""
    agg = players_df.groupBy("first_seen_date").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.col("is_payer")).alias("payers"),
        money_sum("ltv_usd").alias("total_ltv_usd"),
    )
    return agg.where(F.col("cohort_size") >= min_size)


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Daily ad, purchase and total revenue plus one grand-total row, which is 0 without any days."""
    parts = ["ad_revenue_usd", "iap_revenue_usd", "total_revenue_usd"]
    days = daily.groupBy("event_date").agg(*[money_sum(c).alias(c) for c in parts])
    whole = days.agg(*[F.coalesce(money_sum(c), F.lit(0).cast(MONEY)).alias(c) for c in parts])
    return days.select("event_date", F.lit(False).alias("is_total"), *parts).unionByName(
        whole.select(F.lit(None).cast("date").alias("event_date"), F.lit(True).alias("is_total"), *parts))


def revenue_concentration(players_df: DataFrame) -> DataFrame:
    """Share of lifetime revenue by percent-rank band of LTV (descending).

    Percent rank is ``(r - 1) / (n - 1)`` where ``r - 1`` is the number of
    players with a strictly larger LTV (ties share the lowest rank), 0 when
    there is one player. Computed exactly without a global sort; see
    ``ludometrics.operators.ranking``.
    """
    ranks = value_ranks(players_df, "ltv_usd")
    pr = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("above").cast("double") / (F.col("n") - 1).cast("double"))
    band = F.lit(BOTTOM_BAND)
    for name, cut in reversed(CONCENTRATION_BANDS):
        band = F.when(pr < cut, F.lit(name)).otherwise(band)
    banded = ranks.groupBy(band.alias("band")).agg(
        F.sum("cnt").cast("long").alias("users"), F.sum("value_total").cast(MONEY).alias("revenue_usd")
    )
    # The total comes from the same ranked table, so the player table is
    # computed once for the whole report.
    total = ranks.agg(F.sum("value_total").cast(MONEY).alias("grand_total"))
    return banded.crossJoin(F.broadcast(total)).select(
        "band",
        "users",
        "revenue_usd",
        (F.lit(100.0) * ratio(F.col("revenue_usd"), F.col("grand_total"))).alias("pct_total"),
        ratio(F.col("revenue_usd"), F.col("users")).alias("avg_ltv_usd"),
    )
