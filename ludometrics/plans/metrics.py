"""Glossary metrics, analyst queries and dashboard tiles over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.functions import ratio
from ludometrics.operators import metrics as mx
from ludometrics.operators.marts import report
from ludometrics.plans.context import Marts


def arpdau_daily(spark: SparkSession, root: str) -> DataFrame:
    """DAU and revenue per DAU for every date of the daily fact."""
    return report(mx.arpdau_daily(Marts(spark, root).daily))


def arpdau_daily_active_only(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard ARPDAU: revenue of active player-days per DAU."""
    return report(mx.arpdau_daily(Marts(spark, root).daily, active_only=True))


def arpdau_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Whole-window revenue over active player-days."""
    return report(mx.arpdau_pooled(Marts(spark, root).daily))


def arpdau_mean_of_days(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of daily ARPDAU."""
    return report(mx.arpdau_mean_of_days(report(mx.arpdau_daily(Marts(spark, root).daily))))


def arppu(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue per paying player."""
    return report(mx.arppu(Marts(spark, root).players))


def paying_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of players who ever paid."""
    return mx.paying_conversion(Marts(spark, root).players)


def whale_share(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue share of players labelled whale."""
    return report(mx.whale_share(Marts(spark, root).players, "total_iap_revenue_usd"))


def whale_share_raw(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue share of raw purchase rows labelled whale."""
    return report(mx.whale_share(Marts(spark, root).tables.iap_events, "price_usd"))


def retention_at(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Size-weighted day-7 retention."""
    return mx.retention_at(Marts(spark, root, share=True).cohorts, n)


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Size-weighted retention at every offset."""
    return mx.retention_curve(Marts(spark, root, share=True).cohorts)


def retention_vs_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """D1/D7/D14/D30 retention against genre benchmarks."""
    return mx.retention_vs_benchmark(spark, mx.retention_curve(Marts(spark, root, share=True).cohorts, [1, 7, 14, 30]))


def conditional_retention(spark: SparkSession, root: str) -> DataFrame:
    """D7/D1 and D30/D7 retention ratios."""
    return mx.conditional_retention(spark, mx.retention_curve(Marts(spark, root, share=True).cohorts, [1, 7, 30]))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Players, purchase revenue and LTV per payer segment."""
    return report(mx.segment_summary(Marts(spark, root).players))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """Top five countries by total LTV."""
    return report(mx.top_countries(Marts(spark, root).players, 5))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Size, payers and LTV per first-seen cohort of at least 50 players."""
    return report(mx.cohort_revenue(Marts(spark, root).players, 50))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share of the top 1/5/10/50% of players by LTV."""
    return report(mx.revenue_concentration(Marts(spark, root, share=("players",)).players))


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue split into ads and purchases, with a grand total."""
    return report(mx.revenue_trend(Marts(spark, root).daily))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row glossary summary of the headline metrics."""
    m = Marts(spark, root, share=True)
    ltv = m.players.agg(ratio(F.sum("ltv_usd"), F.count(F.lit(1))).alias("ltv_per_user_usd"))
    parts = [
        mx.arpdau_pooled(m.daily).select("arpdau_usd"),
        mx.arppu(m.players).select("arppu_usd"),
        ltv,
        mx.paying_conversion(m.players).select("conversion_rate"),
        mx.whale_share(m.players, "total_iap_revenue_usd").select("whale_share"),
        mx.retention_at(m.cohorts, 7).select(F.col("retention_rate").alias("d7_retention")),
    ]
    out = parts[0]
    for p in parts[1:]:
        # Every part is a one-row global aggregate.
        out = out.crossJoin(F.broadcast(p))
    return out


WHALE_SHARE_RAW_SQL = """
SELECT SUM(CASE WHEN payer_segment = 'whale' THEN price_usd ELSE 0 END) AS whale_iap_usd,
       SUM(price_usd) AS iap_revenue_usd,
       SUM(CASE WHEN payer_segment = 'whale' THEN price_usd ELSE 0 END) / NULLIF(SUM(price_usd), 0) AS whale_share
FROM iap_events
"""
