"""Reports on the raw logs: ads, purchases by product, sessions, event names
and parameters, late shards, orphan players, freshness and id audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ludometrics.operators import activity, ads, products
from ludometrics.operators.marts import report
from ludometrics.plans.context import Marts
from ludometrics.plans.sql_fragments import SESSION_ID, STAGED_GAMEPLAY, with_ctes

# Moment at which source freshness is reported.
FRESHNESS_AS_OF = dt.datetime(2026, 5, 10, 0, 0, 0)


def ad_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate per country with at least 1,000 requests."""
    return ads.ad_fill_rate(Marts(spark, root).tables.ad_events, "country", 1000)


def ad_fill_overall(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate per placement and over the whole log."""
    return ads.ad_fill_overall(Marts(spark, root).tables.ad_events)


def ad_yield_audit(spark: SparkSession, root: str) -> DataFrame:
    """Observed fill and eCPM per placement and tier beside the rate card."""
    t = Marts(spark, root).tables
    return report(ads.ad_yield_audit(t.ad_events, t.country_tiers, t.rate_card))


def ad_events_with_tier(spark: SparkSession, root: str) -> DataFrame:
    """Ad rows tagged with market tier and expected ad unit."""
    t = Marts(spark, root).tables
    return ads.ads_with_tier(t.ad_events, t.country_tiers)


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, purchases and revenue per product."""
    m = Marts(spark, root)
    return report(products.product_sales(m.tables.iap_events, m.players))


def purchases_with_product(spark: SparkSession, root: str) -> DataFrame:
    """Purchases mapped to the price list."""
    t = Marts(spark, root).tables
    return products.purchases_with_product(t.iap_events, t.products)


def user_day_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Player-day sessions with derived session ids."""
    return activity.user_day_sessions(Marts(spark, root).gameplay)


def user_spans(spark: SparkSession, root: str) -> DataFrame:
    """First and last gameplay time per player."""
    return activity.user_spans(Marts(spark, root).gameplay)


def event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per gameplay event name."""
    return activity.event_counts(Marts(spark, root).gameplay)


def event_param_keys(spark: SparkSession, root: str) -> DataFrame:
    """Event parameter key frequencies in the raw gameplay log."""
    return activity.event_param_keys(Marts(spark, root).tables.game_events)


def late_data_dates(spark: SparkSession, root: str) -> DataFrame:
    """Shard dates that received late rows."""
    return activity.late_data_dates(Marts(spark, root).gameplay)


def orphan_user_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ad and purchase players never seen in staged gameplay."""
    m = Marts(spark, root)
    return activity.orphan_user_keys(m.gameplay, {"ad_events": m.tables.ad_events, "iap_events": m.tables.iap_events})


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest event and its age per raw log."""
    t = Marts(spark, root).tables
    return activity.source_freshness(
        {
            "game_events": (t.game_events, "event_timestamp"),
            "ad_events": (t.ad_events, "event_timestamp_us"),
            "iap_events": (t.iap_events, "event_timestamp_us"),
        },
        FRESHNESS_AS_OF,
    )


def session_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ad and purchase rows whose session id is not the derived one."""
    t = Marts(spark, root).tables
    return activity.session_id_audit({"ad_events": t.ad_events, "iap_events": t.iap_events})


def ad_network_yield(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, revenue and eCPM per ad network and placement."""
    return report(ads.ad_network_yield(Marts(spark, root).tables.ad_events))


def dau_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Active players and events per date and platform."""
    return activity.dau_by_platform(Marts(spark, root).gameplay)


_TIER = """
tiered AS (
    SELECT a.*, CAST(COALESCE(t.tier, 3) AS INTEGER) AS tier
    FROM ad_events a LEFT JOIN country_tiers t ON t.country = a.country
)"""

AD_FILL_RATE_SQL = """
SELECT country, COUNT(*) FILTER (WHERE event_name = 'ad_request') AS requests,
       COUNT(*) FILTER (WHERE event_name = 'ad_impression') AS impressions,
       (COUNT(*) FILTER (WHERE event_name = 'ad_impression')) / (COUNT(*) FILTER (WHERE event_name = 'ad_request'))
           AS fill_rate
FROM ad_events GROUP BY country HAVING COUNT(*) FILTER (WHERE event_name = 'ad_request') >= 1000
"""

AD_FILL_OVERALL_SQL = """
SELECT placement, COUNT(*) FILTER (WHERE event_name = 'ad_request') AS requests,
       COUNT(*) FILTER (WHERE event_name = 'ad_impression') AS impressions,
       (COUNT(*) FILTER (WHERE event_name = 'ad_impression'))
           / NULLIF(COUNT(*) FILTER (WHERE event_name = 'ad_request'), 0) AS fill_rate
FROM ad_events GROUP BY ROLLUP (placement)
"""

AD_YIELD_AUDIT_SQL = with_ctes(_TIER, """
SELECT g.placement, g.tier, g.requests, g.impressions, g.revenue_usd, g.impressions / g.requests AS fill_rate,
       1000.0 * g.revenue_usd / NULLIF(g.impressions, 0) AS ecpm_usd,
       r.fill_rate AS planned_fill_rate, r.ecpm_usd AS planned_ecpm_usd
FROM (
    SELECT placement, tier, COUNT(*) FILTER (WHERE event_name = 'ad_request') AS requests,
           COUNT(*) FILTER (WHERE event_name = 'ad_impression') AS impressions,
           COALESCE(SUM(revenue_usd) FILTER (WHERE event_name = 'ad_revenue'), 0) AS revenue_usd
    FROM tiered GROUP BY placement, tier
) g LEFT JOIN rate_card r ON r.placement = g.placement AND r.tier = g.tier
WHERE g.requests > 0""")

AD_EVENTS_WITH_TIER_SQL = with_ctes(_TIER, """
SELECT event_timestamp_us, event_date, user_pseudo_id, event_name, placement, country, ad_unit, tier,
       placement || '_' || CAST(tier AS VARCHAR) AS expected_ad_unit,
       COALESCE(placement || '_' || CAST(tier AS VARCHAR) = ad_unit, false) AS unit_matches
FROM tiered""")


PURCHASES_WITH_PRODUCT_SQL = """
SELECT i.event_timestamp_us, i.user_pseudo_id, i.price_usd, i.product_id, p.product_id AS catalog_product_id,
       p.product_category AS catalog_category, COALESCE(i.product_id = p.product_id, false) AS product_matches
FROM iap_events i
LEFT JOIN (SELECT * FROM products WHERE on_sale) p ON round(p.price_usd * 100) = round(i.price_usd * 100)
"""

USER_DAY_SESSIONS_SQL = with_ctes(STAGED_GAMEPLAY, """
SELECT user_pseudo_id, event_date, CASE WHEN country IS NULL OR country = '' THEN 'ZZ' ELSE country END AS country,
       MIN(event_timestamp_us) AS start_us, MAX(event_timestamp_us) AS end_us,
       CAST((('0x' || left(sha1(user_pseudo_id || '|' || strftime(event_date, '%Y-%m-%d')), 16))::UBIGINT
             & 9223372036854775807::UBIGINT) AS BIGINT) AS ga_session_id
FROM staged_gameplay GROUP BY user_pseudo_id, event_date, country
HAVING MAX(event_timestamp_us) > MIN(event_timestamp_us)""")

USER_SPANS_SQL = with_ctes(STAGED_GAMEPLAY, """
SELECT user_pseudo_id, MIN(event_timestamp_us) AS first_us, MAX(event_timestamp_us) AS last_us,
       COALESCE(MIN(NULLIF(country, '')), 'ZZ') AS country
FROM staged_gameplay GROUP BY user_pseudo_id HAVING MAX(event_timestamp_us) > MIN(event_timestamp_us)""")

EVENT_COUNTS_SQL = with_ctes(STAGED_GAMEPLAY, """
SELECT event_name, COUNT(*) AS rows, COUNT(*) / (SELECT COUNT(*) FROM staged_gameplay) AS share
FROM staged_gameplay GROUP BY event_name""")

EVENT_PARAM_KEYS_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, event_params FROM game_events),
el AS (SELECT rid, unnest(event_params) AS p FROM rows)
SELECT p.key AS key, COUNT(*) AS occurrences, COUNT(DISTINCT rid) AS rows_with_key,
       COUNT(p.value.int_value) AS int_values, COUNT(p.value.string_value) AS string_values
FROM el GROUP BY p.key
"""

LATE_DATA_DATES_SQL = with_ctes(STAGED_GAMEPLAY, """
SELECT event_date, COUNT(*) FILTER (WHERE event_date > CAST(event_timestamp AS DATE)) AS late_rows, COUNT(*) AS rows,
       CAST(MAX(event_date - CAST(event_timestamp AS DATE)) FILTER (WHERE event_date > CAST(event_timestamp AS DATE))
            AS INTEGER) AS max_lag_days
FROM staged_gameplay GROUP BY event_date
HAVING COUNT(*) FILTER (WHERE event_date > CAST(event_timestamp AS DATE)) > 0""")

ORPHAN_USER_KEYS_SQL = with_ctes(STAGED_GAMEPLAY, """
SELECT 'ad_events' AS source_table, user_pseudo_id, COUNT(*) AS rows FROM ad_events
WHERE user_pseudo_id IS NOT NULL AND user_pseudo_id NOT IN (SELECT user_pseudo_id FROM staged_gameplay)
GROUP BY user_pseudo_id
UNION ALL
SELECT 'iap_events', user_pseudo_id, COUNT(*) FROM iap_events
WHERE user_pseudo_id IS NOT NULL AND user_pseudo_id NOT IN (SELECT user_pseudo_id FROM staged_gameplay)
GROUP BY user_pseudo_id""")

SOURCE_FRESHNESS_SQL = """
SELECT source_table, make_timestamp(m) AS newest_event,
       (epoch_us(TIMESTAMP '2026-05-10 00:00:00') - m) / 3600000000.0 AS age_hours
FROM (
    SELECT 'game_events' AS source_table, MAX(event_timestamp) AS m FROM game_events
    UNION ALL SELECT 'ad_events', MAX(event_timestamp_us) FROM ad_events
    UNION ALL SELECT 'iap_events', MAX(event_timestamp_us) FROM iap_events
)
"""

SESSION_ID_AUDIT_SQL = f"""
SELECT 'ad_events' AS source_table, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE ga_session_id IS DISTINCT FROM {SESSION_ID}) AS mismatched_rows
FROM ad_events WHERE user_pseudo_id IS NOT NULL
UNION ALL
SELECT 'iap_events', COUNT(*), COUNT(*) FILTER (WHERE ga_session_id IS DISTINCT FROM {SESSION_ID})
FROM iap_events WHERE user_pseudo_id IS NOT NULL
"""

AD_NETWORK_YIELD_SQL = """
SELECT ad_network, placement, COUNT(*) FILTER (WHERE event_name = 'ad_impression') AS impressions,
       COALESCE(SUM(revenue_usd) FILTER (WHERE event_name = 'ad_revenue'), 0) AS revenue_usd,
       1000.0 * COALESCE(SUM(revenue_usd) FILTER (WHERE event_name = 'ad_revenue'), 0)
           / NULLIF(COUNT(*) FILTER (WHERE event_name = 'ad_impression'), 0) AS ecpm_usd
FROM ad_events WHERE ad_network IS NOT NULL GROUP BY ad_network, placement
"""

DAU_BY_PLATFORM_SQL = with_ctes(STAGED_GAMEPLAY, """
SELECT event_date, platform, COUNT(DISTINCT user_pseudo_id) AS active_players, COUNT(*) AS events
FROM staged_gameplay GROUP BY event_date, platform""")
