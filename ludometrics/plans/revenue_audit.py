"""Audits of the revenue logs as named plans, and the job that repairs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.functions import money_sum
from ludometrics.operators import revenue_audit as audit
from ludometrics.operators import staging
from ludometrics.operators.marts import report
from ludometrics.plans.sql_fragments import SESSION_ID
from ludometrics.session import scratch_path
from ludometrics.sources.folders import FolderTable
from ludometrics.sources.tables import LogTables


def ad_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What each ad network still owes, and what it paid without a known impression, per date."""
    return audit.ad_revenue_reconciliation(LogTables(spark, root).ad_events)


AD_REVENUE_RECONCILIATION_SQL = """
WITH records AS (
    SELECT DISTINCT event_name, event_timestamp_us, event_date, ga_session_id, ad_unit, ad_network, ecpm_usd
    FROM ad_events WHERE event_name IN ('ad_impression', 'ad_revenue')
), pairs AS (
    SELECT event_date, ad_network, ecpm_usd, count(*) FILTER (WHERE event_name = 'ad_impression') AS i, count(*) FILTER (WHERE event_name = 'ad_revenue') AS r
    FROM records GROUP BY event_date, ga_session_id, ad_unit, ad_network, ecpm_usd
)
SELECT event_date::DATE AS event_date, ad_network, sum(i) AS impressions, sum(r) AS revenue_records, sum(greatest(i - r, 0)) AS unpaid_impressions,
       sum(greatest(r - i, 0)) AS unexplained_records, sum(greatest(i - r, 0) * coalesce(ecpm_usd, 0) / 1000) AS unpaid_usd
FROM pairs GROUP BY ALL
"""


def purchase_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each week's purchase revenue per payer segment, by buyers who came, returned, stayed or left."""
    return audit.purchase_revenue_bridge(staging.stage_purchases(LogTables(spark, root).iap_events))


PURCHASE_REVENUE_BRIDGE_SQL = """
WITH known AS (
    SELECT *, date_trunc('week', event_date::DATE)::DATE AS week FROM iap_events WHERE user_pseudo_id IS NOT NULL
), labels AS (
    SELECT user_pseudo_id, coalesce(max(payer_segment), 'unlabelled') AS payer_segment, min(week) AS first_week FROM known GROUP BY 1
), spent AS (
    SELECT user_pseudo_id, week, sum(coalesce(price_usd, 0)) AS usd FROM known GROUP BY 1, 2
), weeks AS (
    SELECT DISTINCT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM known
), states AS (
    SELECT w.week_start, l.payer_segment, l.first_week, n.usd AS now, b.usd AS before
    FROM weeks w CROSS JOIN labels l
    LEFT JOIN spent n ON n.user_pseudo_id = l.user_pseudo_id AND n.week = w.week_start
    LEFT JOIN spent b ON b.user_pseudo_id = l.user_pseudo_id AND b.week = w.week_start - 7
)
SELECT week_start, payer_segment, count(now) AS buyers, coalesce(sum(now), 0) AS revenue_usd,
       coalesce(sum(now) FILTER (WHERE first_week = week_start), 0) AS new_usd,
       coalesce(sum(now) FILTER (WHERE first_week < week_start AND before IS NULL), 0) AS returned_usd,
       round(coalesce(sum(now - before), 0), 2) AS kept_change_usd,
       count(before) FILTER (WHERE now IS NULL) AS lost_buyers, coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS lost_usd
FROM states GROUP BY 1, 2
"""


def repair_revenue_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give lost rows of the ad and purchase logs back to their player, drop repeats, set unusable rows aside.

    Writes ``<out>/<log>`` with the raw log's columns and ``<out>/<log>_set_aside`` with
    a ``reason`` besides. Returns the counts of each log and its clean revenue.
    """
    dest = (out or scratch_path(spark, "repaired-logs")).rstrip("/")
    tables = LogTables(spark, root)
    logs = {"ad_events": tables.ad_events, "iap_events": tables.iap_events}
    revenue = {"ad_events": F.when(F.col("event_name") == "ad_revenue", F.col("revenue_usd")), "iap_events": F.col("price_usd")}
    no_player = F.col("user_pseudo_id").isNull()

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # Rows without a player are few. Stored, their size is known to Spark when it plans the joins.
    lost = {name: stored(f"{name}-lost", log.where(no_player)) for name, log in logs.items()}
    keys = [rows.select("event_date", "ga_session_id") for rows in lost.values()]
    ids = [log.where(~no_player).select("user_pseudo_id").distinct() for log in (tables.game_events, *logs.values())]
    found = stored("session-players", audit.players_of_sessions(ids[0].union(ids[1]).union(ids[2]).distinct(), keys[0].union(keys[1]).distinct()))
    results = []
    for name, log in logs.items():
        again = stored(f"{name}-restored", audit.with_players(lost[name], found))
        rows = log.where(~no_player).unionByName(again)
        reason = audit.unusable(rows)
        clean, aside = FolderTable(spark, f"{dest}/{name}"), FolderTable(spark, f"{dest}/{name}_set_aside")
        clean.replace(rows.where(reason.isNull()).distinct())
        aside.replace(rows.withColumn("reason", reason).where(F.col("reason").isNotNull()))
        whole = clean.read().agg(F.count(F.lit(1)).alias("n"), F.coalesce(money_sum(revenue[name]), F.lit(0)).alias("usd")).first()
        total, set_aside = log.count(), aside.read().count()
        results.append((name, total, again.where(~no_player).count(), set_aside, total - set_aside - whole["n"], whole["n"], float(whole["usd"])))
    return spark.createDataFrame(results, "source_table string, input_rows bigint, restored_rows bigint, set_aside_rows bigint, repeated_rows bigint, "
                                          "clean_rows bigint, clean_revenue_usd double")


def _repaired(name: str, revenue: str) -> str:
    return f"""
SELECT '{name}' AS source_table, (SELECT count(*) FROM {name}) AS input_rows, (SELECT count(*) FROM {name}_held WHERE restored) AS restored_rows,
       (SELECT count(*) FROM {name}_held WHERE NOT usable) AS set_aside_rows, (SELECT count(*) FROM {name}_held WHERE usable) - count(*) AS repeated_rows,
       count(*) AS clean_rows, coalesce(sum({revenue}), 0) AS clean_revenue_usd
FROM (SELECT DISTINCT * EXCLUDE (restored) FROM {name}_held WHERE usable)"""


def _held(name: str) -> str:
    return f"""{name}_held AS (
    SELECT l.* REPLACE (coalesce(l.user_pseudo_id, o.user_pseudo_id) AS user_pseudo_id), l.user_pseudo_id IS NULL AND o.user_pseudo_id IS NOT NULL AS restored,
           coalesce(l.user_pseudo_id, o.user_pseudo_id) IS NOT NULL AND l.is_synthetic IS DISTINCT FROM false AS usable
    FROM {name} l LEFT JOIN owners o ON l.user_pseudo_id IS NULL AND o.event_date = l.event_date AND o.ga_session_id = l.ga_session_id)"""


REPAIR_REVENUE_LOGS_SQL = f"""
WITH players AS (
    SELECT user_pseudo_id FROM game_events UNION SELECT user_pseudo_id FROM ad_events UNION SELECT user_pseudo_id FROM iap_events
), dates AS (
    SELECT event_date FROM ad_events WHERE user_pseudo_id IS NULL UNION SELECT event_date FROM iap_events WHERE user_pseudo_id IS NULL
), owners AS (
    SELECT user_pseudo_id, event_date, {SESSION_ID} AS ga_session_id FROM players CROSS JOIN dates WHERE user_pseudo_id IS NOT NULL
), {_held("ad_events")}, {_held("iap_events")}
{_repaired("ad_events", "CASE WHEN event_name = 'ad_revenue' THEN revenue_usd END")}
UNION ALL {_repaired("iap_events", "price_usd")}
"""
