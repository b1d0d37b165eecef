"""Staging: typed, flattened views of the three raw logs.

Staging is lazy (plain projections and filters), so every downstream plan
still prunes columns and pushes its filters down to the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludometrics.functions import event_param_int

# Shard window of the gameplay log that the marts are built from: shards
# before the start are exports that predate the game's launch window.
GAMEPLAY_WINDOW = ("20260302", "20261231")


def counted_gameplay(raw: DataFrame, window: tuple[str, str] = GAMEPLAY_WINDOW) -> DataFrame:
    """The raw gameplay rows that count: those with a player, from shards inside the window."""
    return raw.where(F.col("user_pseudo_id").isNotNull() & F.col("shard_suffix").between(*window))


def stage_gameplay(raw: DataFrame, window: tuple[str, str] = GAMEPLAY_WINDOW) -> DataFrame:
    """Thirteen flat columns of gameplay, rows without a player dropped.

    ``event_date`` is the shard date. Repeated rows are kept: the log is
    counted as exported.
    """
    return counted_gameplay(raw, window).select(
        F.col("event_timestamp").alias("event_timestamp_us"),
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        F.to_date("shard_suffix", "yyyyMMdd").alias("event_date"),
        "event_name",
        "user_pseudo_id",
        F.col("geo.country").alias("country"),
        "platform",
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("device_os"),
        F.col("traffic_source.name").alias("traffic_source_name"),
        F.col("traffic_source.medium").alias("traffic_source_medium"),
        F.col("traffic_source.source").alias("traffic_source_source"),
        event_param_int("event_params", "engagement_time_msec").alias("engagement_time_msec"),
    )


def stage_ads(raw: DataFrame) -> DataFrame:
    """The ad log with a typed date and a timestamp; every row kept.

    The date is the request's date as logged: impression and revenue rows
    after midnight keep it.
    """
    return raw.select(
        "event_timestamp_us",
        F.timestamp_micros("event_timestamp_us").alias("event_timestamp"),
        F.col("event_date").cast("date").alias("event_date"),
        "user_pseudo_id",
        "ga_session_id",
        "event_name",
        "placement",
        "ad_unit",
        "country",
        "ad_network",
        "ecpm_usd",
        "revenue_usd",
        "is_synthetic",
    )


def stage_purchases(raw: DataFrame) -> DataFrame:
    """The purchase log with a typed date and a timestamp; every row kept."""
    return raw.select(
        "event_timestamp_us",
        F.timestamp_micros("event_timestamp_us").alias("event_timestamp"),
        F.col("event_date").cast("date").alias("event_date"),
        "user_pseudo_id",
        "ga_session_id",
        "event_name",
        "product_id",
        "product_category",
        "price_usd",
        "country",
        "payer_segment",
        "is_synthetic",
    )
