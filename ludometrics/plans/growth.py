"""Growth, segmentation and experiment reports as named plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.operators import activity, experiments, growth, metrics as mx, products, segments
from ludometrics.operators.lookups import DEFAULT_TIER, with_country_tier
from ludometrics.operators.marts import report
from ludometrics.plans.context import Marts


def assign_payer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Whale/dolphin/minnow by actual spend against exact percentiles."""
    return report(segments.assign_payer_segments(Marts(spark, root, share=("players",)).players))


def assign_payer_segments_approx(spark: SparkSession, root: str) -> DataFrame:
    """Spend segments with cutoffs that may be off by a small rank error."""
    return report(segments.assign_payer_segments_approx(Marts(spark, root, share=("players",)).players))


def players_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    """Player rows with segments from actual spend."""
    m = Marts(spark, root, share=True)
    return report(segments.with_spend_segments(m.players, segments.assign_payer_segments(m.players)))


def windowed_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Revenue within 7/30/90/365 days of first seen, fully observed windows only."""
    m = Marts(spark, root, share=True)
    return report(growth.windowed_ltv(spark, m.players, m.daily))


def arpdau_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Daily ARPDAU by payer status, split into ads and purchases, with change."""
    return growth.arpdau_breakdown(Marts(spark, root).daily)


def purchase_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly buyers, purchases and revenue per country, with change."""
    return report(growth.purchase_trend(Marts(spark, root).purchases, "country", "week"))


def metric_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """DAU, revenue and ARPDAU values far from their trailing 30-day median."""
    series = report(mx.arpdau_daily(Marts(spark, root).daily))
    return growth.metric_anomalies(series, ["dau", "revenue_usd", "arpdau_usd"])


def retention_by_device_os(spark: SparkSession, root: str) -> DataFrame:
    """Retention cohorts split by each player's device operating system."""
    m = Marts(spark, root, share=True)
    dims = m.gameplay.select("user_pseudo_id", "device_os").distinct().groupBy("user_pseudo_id").agg(F.min("device_os").alias("device_os"))
    return growth.retention_by(m.players, m.daily, dims, ["device_os"], m.max_offset)


def _player_tiers(m: Marts) -> DataFrame:
    """Market tier of each player with gameplay, by the smallest name among the player's countries."""
    named = m.gameplay.select("user_pseudo_id", F.nullif(F.col("country"), F.lit("")).alias("country"))
    countries = named.distinct().groupBy("user_pseudo_id").agg(F.min("country").alias("country"))
    return with_country_tier(countries, m.tables.country_tiers)


def arpdau_breakdown_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Daily ARPDAU by payer segment and by market tier, split into ads and purchases, with change."""
    m = Marts(spark, root, share=True)
    ids = m.players.select("user_pseudo_id", "payer_segment")
    # Players without gameplay have no country: the default tier.
    tiers = ids.join(_player_tiers(m).select("user_pseudo_id", "tier"), "user_pseudo_id", "left").select(
        "user_pseudo_id", F.coalesce(F.col("tier"), F.lit(DEFAULT_TIER)).cast("int").cast("string").alias("country_tier"))
    splits = [
        growth.arpdau_breakdown(m.daily, by, attributes).withColumnRenamed(by, "group_value").select(F.lit(by).alias("split_by"), "*")
        for by, attributes in (("payer_segment", ids), ("country_tier", tiers))
    ]
    return splits[0].unionByName(splits[1])


def hourly_purchase_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly buyers, purchases and revenue per country, to find where and when a store outage began."""
    return report(growth.hourly_purchase_trend(Marts(spark, root).purchases))


def retention_by_payer_segment(spark: SparkSession, root: str) -> DataFrame:
    """Retention curve of each payer segment, to see whether those who bring the revenue keep coming back."""
    m = Marts(spark, root, share=True)
    return growth.retention_curve_by(m.players, m.daily, "payer_segment", m.max_offset)


def retention_by_country_tier(spark: SparkSession, root: str) -> DataFrame:
    """Retention cohorts split by the market tier of each player's country."""
    m = Marts(spark, root, share=True)
    out = growth.retention_by(m.players, m.daily, _player_tiers(m), ["tier"], m.max_offset)
    # Players without gameplay have no country: the default tier.
    return out.withColumn("tier", F.coalesce(F.col("tier"), F.lit(DEFAULT_TIER)).cast("int")).groupBy(
        "tier", "cohort_date", "day_offset"
    ).agg(F.sum("cohort_size").alias("cohort_size"), F.sum("retained_users").alias("retained_users")).select(
        "tier", "cohort_date", "day_offset", F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("retained_users").cast("long").alias("retained_users"),
        F.try_divide(F.col("retained_users").cast("double"), F.col("cohort_size").cast("double")).alias("retention_rate"),
    )


def funnel(spark: SparkSession, root: str) -> DataFrame:
    """Session start, then level complete, then purchase, each strictly later."""
    m = Marts(spark, root)
    return growth.funnel(m.gameplay, m.tables.iap_events)


def first_session_profile(spark: SparkSession, root: str) -> DataFrame:
    """Day-0 play of D1 returners against churners."""
    m = Marts(spark, root, share=True)
    return growth.first_session_profile(m.players, m.daily, m.gameplay)


def assign_variant(spark: SparkSession, root: str) -> DataFrame:
    """Stable 50/50 assignment for the welcome bundle price test."""
    return experiments.assign_variant(Marts(spark, root).players)


def experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Per-arm readout of the welcome bundle price test over first seven days."""
    m = Marts(spark, root, share=True)
    return report(experiments.experiment_readout(m.players, m.daily, m.purchases, m.tables.products))


def test_sample_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Players per arm and days to read buyer-share lifts per product."""
    m = Marts(spark, root, share=True)
    sales = report(products.product_sales(m.tables.iap_events, m.players))
    return experiments.test_sample_sizes(spark, sales, m.players)


def retention_test_sample_size(spark: SparkSession, root: str) -> DataFrame:
    """Players per arm and days to read a 4.6-point D1 retention lift."""
    m = Marts(spark, root, share=True)
    return experiments.retention_test_sample_size(mx.retention_at(m.cohorts, 1), m.players)


def payer_conversion_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: payers converting within 0, 1, 7 and 30 days of first seen."""
    m = Marts(spark, root, share=True)
    return growth.payer_conversion_latency(m.players, m.daily)


def session_length_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date: sessions, mean and approximate median / p90 session length."""
    return growth.session_length_daily(activity.user_day_sessions(Marts(spark, root).gameplay))


def traffic_source_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Players, payers and LTV per install traffic source."""
    m = Marts(spark, root)
    return report(growth.traffic_source_ltv(m.players, m.gameplay))


PURCHASE_TREND_SQL = """
WITH w AS (
    SELECT date_trunc('week', CAST(event_date AS DATE)) AS week_start, country,
           COUNT(DISTINCT user_pseudo_id) AS buyers, COUNT(*) AS purchases, SUM(price_usd) AS revenue_usd
    FROM iap_events GROUP BY 1, 2
)
SELECT CAST(a.week_start AS DATE) AS week_start, a.country, a.buyers, a.purchases, a.revenue_usd,
       a.revenue_usd / NULLIF(SUM(a.revenue_usd) OVER (PARTITION BY a.week_start), 0) AS revenue_share,
       a.revenue_usd - b.revenue_usd AS revenue_change_usd
FROM w a LEFT JOIN w b ON b.country = a.country AND b.week_start = a.week_start - INTERVAL 7 DAY
"""
