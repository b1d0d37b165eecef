"""Live-operations reports and the jobs that keep their tables, as named plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.operators import activity, experiments, growth, liveops, marts, prediction, staging
from ludometrics.operators.marts import report
from ludometrics.plans.context import Marts
from ludometrics.plans.jobs import REFRESH_FROM, is_late
from ludometrics.plans.sql_fragments import STAGED_GAMEPLAY, with_ctes
from ludometrics.session import scratch_path
from ludometrics.sources.folders import FolderTable
from ludometrics.sources.tables import LogTables, table_path
from ludometrics.streaming.ad_fill import read_ad_fill, run_ad_fill_monitor

# Dates up to which revenue is known when cohorts are projected; what follows the first checks the method.
PROJECTED_FROM = (dt.date(2026, 4, 20), dt.date(2026, 5, 4))
# Players first seen by the first date teach what later buyers do at first; those of the next two are scored.
BUYERS_LEARNED_UNTIL, BUYERS_SCORED = dt.date(2026, 3, 23), (dt.date(2026, 3, 24), dt.date(2026, 4, 28))
# Last day of the logs: outcomes of later days are not known.
LOGS_END = dt.date(2026, 5, 4)
# Groups of players that a refresh of their days of play rewrites one by one.
PLAYER_GROUPS = 64


def gameplay_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Play sessions by breaks of more than 30 minutes."""
    return activity.gameplay_sessions(Marts(spark, root).gameplay)


GAMEPLAY_SESSIONS_SQL = with_ctes(STAGED_GAMEPLAY, """
, steps AS (
    SELECT *, event_timestamp_us - lag(event_timestamp_us) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp_us) AS pause
    FROM staged_gameplay
), numbered AS (
    SELECT *, sum(CASE WHEN pause <= 1800000000 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp_us RANGE UNBOUNDED PRECEDING) AS session
    FROM steps
)
SELECT user_pseudo_id, min(event_timestamp_us) AS start_us, max(event_timestamp_us) AS end_us, count(*) AS event_count,
       count(*) FILTER (WHERE event_name = 'level_complete') AS level_completes
FROM numbered GROUP BY user_pseudo_id, session
""")


def level_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Starts, completions and fails per level, and how many players stopped there."""
    return activity.level_difficulty(staging.counted_gameplay(LogTables(spark, root).game_events))


LEVEL_DIFFICULTY_SQL = """
WITH named AS (
    SELECT user_pseudo_id, event_timestamp, event_name, list_filter(event_params, lambda p: p.key = 'level')[1].value.int_value AS level
    FROM game_events
    WHERE user_pseudo_id IS NOT NULL AND shard_suffix BETWEEN '20260302' AND '20261231'
      AND event_name IN ('level_start', 'level_complete', 'level_fail')
), last AS (
    SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, level FROM named WHERE level IS NOT NULL
    ORDER BY user_pseudo_id, event_timestamp DESC, level DESC
)
SELECT level, count(DISTINCT user_pseudo_id) AS players, count(*) FILTER (WHERE event_name = 'level_start') AS starts,
       count(*) FILTER (WHERE event_name = 'level_complete') AS completes, count(*) FILTER (WHERE event_name = 'level_fail') AS fails,
       fails / nullif(starts, 0) AS fail_start_ratio, (SELECT count(*) FROM last WHERE last.level = named.level) AS stopped_players
FROM named WHERE level IS NOT NULL GROUP BY level
"""


def whale_watch(spark: SparkSession, root: str) -> DataFrame:
    """Every whale with latest play and purchase, longest break and recent spend."""
    m = Marts(spark, root, share=("daily",))
    return report(liveops.whale_watch(m.daily, m.purchases))


def arpdau_drop_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ARPDAU by its drivers, each against its trailing median."""
    return liveops.arpdau_drivers(Marts(spark, root).daily)


def rolling_active_players(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Players active over the last 1, 7 and 30 days of every date.

    Writes one summary per date under ``out`` and answers all windows from those.
    """
    summaries = FolderTable(spark, out or scratch_path(spark, "daily-players"))
    summaries.replace(liveops.daily_player_sketches(Marts(spark, root).daily).coalesce(1))
    return liveops.rolling_active_players(summaries.read())


class StoredActivity:
    """Every player's days of play under ``path``, in groups of players that late data rewrite on their own."""

    def __init__(self, spark: SparkSession, path: str, groups: int = PLAYER_GROUPS):
        self.table = FolderTable(spark, path)
        self.groups = groups

    def _grouped(self, activity_rows: DataFrame) -> DataFrame:
        group = F.pmod(F.xxhash64("user_pseudo_id"), F.lit(self.groups)).cast("int").alias("player_group")
        return activity_rows.select(group, "user_pseudo_id", "first_seen_date", "active_dates").repartition("player_group")

    def build(self, daily: DataFrame) -> None:
        self.table.replace(self._grouped(liveops.player_activity(daily)), partition_by="player_group")

    def add(self, late: DataFrame) -> None:
        """Add the days in ``late``, a daily fact of late rows. Adding them again changes nothing."""
        fresh = self._grouped(liveops.player_activity(late))
        touched = [r[0] for r in fresh.select("player_group").distinct().collect()]  # PLAYER_GROUPS at most
        if touched:
            stored = self.table.read().where(F.col("player_group").isin(touched)).drop("player_group")
            self.table.replace_partitions(self._grouped(liveops.merged_activity(stored, fresh.drop("player_group"))), "player_group", [str(g) for g in touched])

    def read(self) -> DataFrame:
        return self.table.read().select("user_pseudo_id", "first_seen_date", "active_dates")


def refresh_player_activity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each player's days of play without recent late rows, let those arrive, and write retention from the table alone.

    Returns the table of players; ``<out>/retention_cohorts`` has the retention.
    """
    dest = (out or scratch_path(spark, "player-activity")).rstrip("/")
    m = Marts(spark, root)
    none = m.ads.limit(0), m.purchases.limit(0)
    days = StoredActivity(spark, f"{dest}/player_activity")
    days.build(marts.revenue_daily(m.gameplay.where(~is_late(REFRESH_FROM)), m.ads, m.purchases))
    days.add(marts.revenue_daily(m.gameplay.where(is_late(REFRESH_FROM)), *none))
    FolderTable(spark, f"{dest}/retention_cohorts").replace(liveops.retention_from_activity(days.read()))
    return days.read()


def price_test_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The price test as read on each date, and whether it may stop."""
    m = Marts(spark, root, share=True)
    ltv = growth.windowed_ltv(spark, m.players, m.daily, [7])
    return liveops.price_test_monitor(ltv, experiments.assign_variant(m.players), m.players.select("user_pseudo_id", "first_seen_date"))


def projected_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per player of each cohort over a year, projected from two dates."""
    m = Marts(spark, root, share=("daily",))
    first, second = (liveops.projected_ltv(m.daily, cutoff) for cutoff in PROJECTED_FROM)
    return report(first.unionByName(second))


def likely_buyers(spark: SparkSession, root: str) -> DataFrame:
    """The chance that a player buys in the two weeks after their first, from that first week alone."""
    m = Marts(spark, root, share=("daily",))
    path = scratch_path(spark, "first-weeks")
    seen = prediction.first_days(m.players, m.daily, days=7, ahead=14, known_until=LOGS_END)
    seen.write.parquet(path)
    return prediction.buying_chances(spark.read.schema(seen.schema).parquet(path), BUYERS_LEARNED_UNTIL, *BUYERS_SCORED)


def ad_fill_monitor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the hourly watch on ad delivery until it has caught up with the log; returns its table."""
    dest = (out or scratch_path(spark, "ad-fill")).rstrip("/")
    run_ad_fill_monitor(spark, table_path(root, "ad_events"), LogTables(spark, root).rate_card, f"{dest}/hours", f"{dest}/_checkpoint")
    return read_ad_fill(spark, f"{dest}/hours")


AD_FILL_MONITOR_SQL = """
SELECT date_trunc('hour', make_timestamp(event_timestamp_us)) AS hour_start, a.ad_unit,
       count(*) FILTER (WHERE event_name = 'ad_request') AS requests, count(*) FILTER (WHERE event_name = 'ad_impression') AS impressions,
       impressions / nullif(requests, 0) AS fill_rate, requests * any_value(r.fill_rate) - impressions AS missing_impressions
FROM ad_events a LEFT JOIN rate_card r ON r.ad_unit = a.ad_unit
WHERE event_name IN ('ad_request', 'ad_impression') GROUP BY 1, 2
"""
