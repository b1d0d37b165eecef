"""Gameplay log shards.

The gameplay log is exported in daily shards; a row's date is the date of
the shard it landed in, never the date of its timestamp (about 2% of rows
arrive one to three days late).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.schemas import GAME_EVENTS


def shard_date(suffix_col: str = "shard_suffix"):
    """The shard's ``yyyyMMdd`` suffix as a date."""
    return F.to_date(F.col(suffix_col), "yyyyMMdd")


def suffix(day: dt.date | str) -> str:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.strftime("%Y%m%d")


def read_event_shards(spark: SparkSession, path: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows of the shards whose date lies in ``[start, end]``, plus ``event_date``.

    The range becomes a filter on ``shard_suffix``: on a layout partitioned by
    ``shard_suffix=`` it prunes whole directories, on a flat table it is
    pushed into the Parquet scan and skips row groups by their statistics.
    """
    lo, hi = suffix(start), suffix(end)
    raw = spark.read.schema(GAME_EVENTS).parquet(path)
    return raw.where(F.col("shard_suffix").between(lo, hi)).withColumn("event_date", shard_date())


def read_shard_folders(spark: SparkSession, root: str, start: dt.date | str, end: dt.date | str,
                       prefix: str = "events_") -> DataFrame:
    """Gameplay stored as one folder per daily shard (``<root>/<prefix>YYYYMMDD``).

    Only the folders of the range are named, through one brace glob, so shards
    outside the range are never listed or opened; missing days are skipped.
    ``event_date`` comes from the folder name of each row's file.
    """
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = [(lo + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((hi - lo).days + 1)]
    pattern = f"{root.rstrip('/')}/{prefix}{{{','.join(days)}}}"
    raw = spark.read.schema(GAME_EVENTS).parquet(pattern)
    folder_day = F.regexp_extract(F.col("_metadata.file_path"), prefix + r"(\d{8})", 1)
    return raw.withColumn("event_date", F.to_date(folder_day, "yyyyMMdd"))
