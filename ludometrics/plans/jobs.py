"""Jobs that write: the nightly mart build, the late-data refresh, snapshots
and raw log loads.

Marts go live together as one release (``ludometrics.sources.releases``); other
outputs are ordinary Parquet folders (``ludometrics.sources.folders``) that finished
files replace by rename. A job stopped part way and started again leaves the same
tables as one clean run. Each job takes its output folder;
when none is given a fresh folder under the session's checkpoint folder is
used.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.functions import utc_date
from ludometrics.operators import marts, quality as q, staging
from ludometrics.operators.marts import exact, report
from ludometrics.plans.context import Marts, StoredMarts
from ludometrics.plans.quality import PLAYER_SEGMENTS, scan
from ludometrics.schemas import AD_EVENTS, IAP_EVENTS, REVENUE_DAILY_COLUMNS
from ludometrics.session import scratch_path
from ludometrics.sources.releases import Releases
from ludometrics.sources.raw_logs import read_loaded, write_raw
from ludometrics.sources.snapshots import snapshot_tables as write_snapshots
from ludometrics.sources.tables import LogTables, table_path
from ludometrics.sources.folders import FolderTable
from ludometrics.streaming.revenue_daily import read_fact, run_revenue_daily_stream

log = logging.getLogger(__name__)

# Late gameplay rows on shards from this date on are held back to build the
# stale fact that the refresh then repairs.
REFRESH_FROM = dt.date(2026, 4, 21)


def _mart_column_tests(daily: DataFrame, players_df: DataFrame, cohorts: DataFrame) -> DataFrame:
    return q.union_reports([
        q.column_tests(daily, "revenue_daily",
                       ["event_date", "user_pseudo_id", "total_revenue_usd", "is_active_today", "is_paying_today"]),
        q.column_tests(players_df, "players", ["user_pseudo_id", "ltv_usd", "is_payer", "payer_segment"],
                       unique_cols=["user_pseudo_id"], accepted={"payer_segment": PLAYER_SEGMENTS}),
        q.column_tests(cohorts, "retention_cohorts", ["cohort_date", "day_offset", "cohort_size", "retention_rate"]),
    ])


def by_date_and_player(daily: DataFrame) -> DataFrame:
    """Range-partition the fact by (date, player) before a date-partitioned write.

    Each task then holds a contiguous slice of one or a few dates, so every
    date gets a handful of large files sorted by player instead of one small
    file per task, and a busy date is still split across several tasks.
    """
    return daily.repartitionByRange("event_date", "user_pseudo_id")


def write_marts(spark: SparkSession, daily: DataFrame, purchases: DataFrame, folder: str,
                max_offset: int = 30) -> dict[str, DataFrame]:
    """Write the daily fact into a new folder, then players and cohorts built from the written fact.

    Re-reading the written fact cuts the lineage: players and cohorts do not
    recompute the fact, and a lost executor only reruns the current stage.
    The fact is partitioned by date and sorted by player inside each file;
    players are sorted by id and cohorts by date for min/max skipping.
    """
    def written(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        df.write.partitionBy(*partition_by).parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}").select(*df.columns)

    fact = written("revenue_daily", report(by_date_and_player(daily)).sortWithinPartitions("event_date", "user_pseudo_id"), "event_date")
    players_df = marts.players(exact(fact), purchases)
    players_df = written("players", report(players_df.repartitionByRange("user_pseudo_id")).sortWithinPartitions("user_pseudo_id"))
    cohorts = marts.retention_cohorts(players_df, exact(fact), max_offset)
    cohorts = written("retention_cohorts", cohorts.repartition(1, "cohort_date").sortWithinPartitions("cohort_date", "day_offset"))
    return {"revenue_daily": fact, "players": players_df, "retention_cohorts": cohorts}


def build_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly full rebuild: stage, write the three marts, run their column tests, publish all together.

    Returns one row per written table with its row count. Column test
    failures are written beside the marts as ``mart_column_tests`` and do not
    stop the build; ``gated_mart_refresh`` is the build that they stop.
    """
    releases = Releases(spark, out or scratch_path(spark, "marts"))
    folder, m = releases.new(), Marts(spark, root)
    tables = write_marts(spark, m.daily, m.purchases, folder, m.max_offset)
    _mart_column_tests(*tables.values()).coalesce(1).write.parquet(f"{folder}/mart_column_tests")
    counts = [(name, df.count()) for name, df in tables.items()]
    releases.publish(folder)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def gated_mart_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the marts and publish them only if every check on them and on the raw logs passes.

    The checks are those of the daily quality scan and the marts' column tests, all
    evaluated on the new tables before anything is decided. Their results stay beside
    the tables as ``quality_scan`` and ``mart_column_tests``. A build that fails is
    left where it was written, the live marts stay as they are, and the failed checks
    are logged by name. Returns per mart its new row count, the failed checks of the
    whole gate, and whether it went live.
    """
    releases = Releases(spark, out or scratch_path(spark, "marts"))
    folder, m = releases.new(), Marts(spark, root)
    tables = write_marts(spark, m.daily, m.purchases, folder, m.max_offset)
    fresh = StoredMarts(spark, root, folder=folder)
    results = {"quality_scan": (scan(fresh), F.concat_ws(".", "table_name", "check")),
               "mart_column_tests": (_mart_column_tests(*tables.values()), F.concat_ws(".", "table_name", "test", "column_name"))}
    failed: list[str] = []
    for name, (rows, label) in results.items():
        rows.coalesce(1).write.parquet(f"{folder}/{name}")
        failed += [r[0] for r in spark.read.parquet(f"{folder}/{name}").where("NOT passed").select(label).collect()]
    counts = [(name, df.count(), len(failed), not failed) for name, df in tables.items()]
    if failed:
        log.error("marts in %s are held back; failed: %s", folder, ", ".join(sorted(failed)))
    else:
        releases.publish(folder)
    return spark.createDataFrame(counts, "table_name string, candidate_rows bigint, failed_checks bigint, published boolean")


def is_late(since: dt.date):
    """Staged rows that came late (shard date after the timestamp's UTC date) on shards from ``since``."""
    late = (F.col("event_date") > utc_date("event_timestamp_us")) & (F.col("event_date") >= F.lit(since))
    return F.coalesce(late, F.lit(False))


def logs_of_dates(tables: LogTables, dates: list[dt.date]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three staged logs of some dates, chosen by the raw text columns so that the scans skip other dates."""
    days = [d.isoformat() for d in dates]
    shards = F.col("shard_suffix").isin([d.replace("-", "") for d in days])
    dated = F.col("event_date").isin(days)
    return (staging.stage_gameplay(tables.game_events.where(shards)), staging.stage_ads(tables.ad_events.where(dated)),
            staging.stage_purchases(tables.iap_events.where(dated)))


def refresh_dates(fact: FolderTable, tables: LogTables, dates: list[dt.date]) -> None:
    """Rebuild only ``dates`` of a stored daily fact from the logs.

    Other dates keep their files, and dates that no longer have rows lose
    their partition. Rerunning with the same dates changes nothing.
    """
    if not dates:
        return
    fresh = marts.revenue_daily(*logs_of_dates(tables, dates))
    fact.replace_partitions(report(by_date_and_player(fresh)), "event_date", [d.isoformat() for d in dates],
                            sort_by=["user_pseudo_id"])


def refresh_revenue_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a fact built without recent late rows, refresh the touched dates, rebuild players and cohorts.

    Returns the refreshed daily fact.
    """
    dest = (out or scratch_path(spark, "refresh")).rstrip("/")
    m = Marts(spark, root)
    held_back = m.gameplay.where(is_late(REFRESH_FROM))
    stale_gameplay = m.gameplay.where(~is_late(REFRESH_FROM))
    stale = marts.revenue_daily(stale_gameplay, m.ads, m.purchases)
    fact = FolderTable(spark, f"{dest}/revenue_daily")
    fact.replace(report(by_date_and_player(stale)), partition_by="event_date", sort_by=["user_pseudo_id"])
    # One row per touched shard date: a short list.
    dates = [r[0] for r in held_back.select("event_date").distinct().collect()]
    refresh_dates(fact, m.tables, dates)
    stored = exact(fact.read())
    players_df = marts.players(stored, m.purchases)
    pl = FolderTable(spark, f"{dest}/players")
    pl.replace(report(players_df), sort_by=["user_pseudo_id"])
    FolderTable(spark, f"{dest}/retention_cohorts").replace(marts.retention_cohorts(pl.read(), stored))
    return fact.read().select(*REVENUE_DAILY_COLUMNS)


def snapshot_tables(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Copy the three marts and the two raw revenue logs for ad-hoc analysis."""
    m = Marts(spark, root, share=True)
    tables = {
        "analytics__revenue_daily": report(m.daily),
        "analytics__players": report(m.players),
        "analytics__retention_cohorts": m.cohorts,
        "raw__ad_events": m.tables.ad_events,
        "raw__iap_events": m.tables.iap_events,
    }
    return write_snapshots(spark, tables, dest or scratch_path(spark, "snapshots"))


def load_raw_ad_log(spark: SparkSession, root: str, dest: str | None = None, mode: str = "replace") -> DataFrame:
    """Conform the ad log to its twelve columns, write it, read it back."""
    path = dest or scratch_path(spark, "raw-ad-events")
    write_raw(spark, Marts(spark, root).tables.ad_events, path, AD_EVENTS, mode)
    return read_loaded(spark, path, AD_EVENTS)


def load_raw_purchase_log(spark: SparkSession, root: str, dest: str | None = None, mode: str = "replace") -> DataFrame:
    """Conform the purchase log to its eleven columns, write it, read it back."""
    path = dest or scratch_path(spark, "raw-iap-events")
    write_raw(spark, Marts(spark, root).tables.iap_events, path, IAP_EVENTS, mode)
    return read_loaded(spark, path, IAP_EVENTS)


LOAD_RAW_AD_LOG_SQL = "SELECT * FROM ad_events"
LOAD_RAW_PURCHASE_LOG_SQL = "SELECT * FROM iap_events"


def revenue_daily_streaming(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the streaming daily fact over the three logs until caught up; return the table."""
    dest = (out or scratch_path(spark, "stream")).rstrip("/")
    run_revenue_daily_stream(
        spark, table_path(root, "game_events"), table_path(root, "ad_events"), table_path(root, "iap_events"),
        f"{dest}/revenue_daily", f"{dest}/_checkpoint",
    )
    return read_fact(spark, f"{dest}/revenue_daily")
