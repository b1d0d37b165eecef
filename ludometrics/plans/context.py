"""Lazily built staged logs and marts of one dataset folder.

A plan asks for what it needs; each piece is built once per context.

Branches of one plan that read the daily fact or the player table push
different filters and column sets into them, so Spark cannot reuse their
shuffles and would rebuild them from the raw logs once per branch. Plans
that consume a mart more than once therefore name it in ``share`` (True for
both): it is then written once as Parquet under the shared
``spark.checkpoint.dir``, where each branch reads only its columns, and a lost
executor does not replay the log scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ludometrics.operators import marts, staging
from ludometrics.schemas import PLAYERS_COLUMNS, RETENTION_COHORTS_COLUMNS, REVENUE_DAILY_COLUMNS
from ludometrics.session import scratch_path
from ludometrics.sources.tables import LogTables
from ludometrics.sources.releases import Releases


class Marts:
    def __init__(self, spark: SparkSession, root: str, window: tuple[str, str] = staging.GAMEPLAY_WINDOW,
                 max_offset: int = 30, share: bool | tuple[str, ...] = False):
        self.spark = spark
        self.share = ("daily", "players") if share is True else share or ()
        self.root = root
        self.tables = LogTables(spark, root)
        self.window = window
        self.max_offset = max_offset

    @cached_property
    def gameplay(self) -> DataFrame:
        return staging.stage_gameplay(self.tables.game_events, self.window)

    @cached_property
    def ads(self) -> DataFrame:
        return staging.stage_ads(self.tables.ad_events)

    @cached_property
    def purchases(self) -> DataFrame:
        return staging.stage_purchases(self.tables.iap_events)

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.share:
            return df
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def daily(self) -> DataFrame:
        return self._shared("daily", marts.revenue_daily(self.gameplay, self.ads, self.purchases))

    @cached_property
    def players(self) -> DataFrame:
        return self._shared("players", marts.players(self.daily, self.purchases))

    @cached_property
    def cohorts(self) -> DataFrame:
        return marts.retention_cohorts(self.players, self.daily, self.max_offset)


class StoredMarts(Marts):
    """Marts read from the tables that a mart build published under ``store``, or from one release's ``folder``.

    All marts come from the release that is live when the object is made, also if
    another one is published meanwhile.

    Reports run this way scan the stored daily fact (pruned by date
    partition) and player table instead of rebuilding them from the logs;
    staged logs are still read from ``root`` when a report needs them.
    """

    def __init__(self, spark: SparkSession, root: str, store: str | None = None, folder: str | None = None, **kwargs):
        super().__init__(spark, root, **kwargs)
        self.folder = folder or (Releases(spark, store).live() if store else None)
        if self.folder is None:
            raise FileNotFoundError(f"no marts are published under {store}")

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @cached_property
    def daily(self) -> DataFrame:
        return marts.exact(self._stored("revenue_daily")).select(*REVENUE_DAILY_COLUMNS)

    @cached_property
    def players(self) -> DataFrame:
        return marts.exact(self._stored("players")).select(*PLAYERS_COLUMNS)

    @cached_property
    def cohorts(self) -> DataFrame:
        return self._stored("retention_cohorts").select(*RETENTION_COHORTS_COLUMNS)
