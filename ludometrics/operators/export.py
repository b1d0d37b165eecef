"""Sampled event export to an outside analytics service.

Players are sampled deterministically by hash (over-representing payers),
their gameplay milestones, ad impressions and purchases are merged into one
time-ordered timeline, shaped as payloads with an idempotency key, and
payloads already delivered are skipped. The sample is bounded (``n``
players), so it is broadcast into the semi joins that pull their rows out of
the full logs; the timeline cap is a top-k that each task bounds locally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludometrics.functions import hash13

# Gameplay events that the export keeps.
EXPORTED_GAMEPLAY_EVENTS = ["session_start", "level_start", "level_complete", "level_fail", "first_open"]

TIMELINE_COLUMNS = ["user_pseudo_id", "event_timestamp_us", "event_name", "country", "placement", "revenue_usd",
                    "product_id", "payer_segment"]


def known_players(gameplay: DataFrame, ads: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every player of the staged logs and whether they ever bought, without building the marts."""
    ids = [log.select("user_pseudo_id", F.lit(payer).alias("is_payer"))
           for log, payer in ((gameplay, False), (ads, False), (purchases, True))]
    return ids[0].unionByName(ids[1]).unionByName(ids[2]).groupBy("user_pseudo_id").agg(F.max("is_payer").alias("is_payer"))


def stratified_user_sample(players_df: DataFrame, n: int = 50) -> DataFrame:
    """The first ``max(n // 2, 5)`` payers and the first ``n`` minus that many players in hash order.

    Hash order is the 52-bit MD5 prefix of the id, then the id. The two halves
    may overlap; each player appears once.
    """
    payers_k = max(n // 2, 5)
    rest_k = max(n - payers_k, 0)
    known = players_df.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "is_payer", hash13(F.col("user_pseudo_id")).alias("_h")
    )
    order = [F.col("_h"), F.col("user_pseudo_id")]
    payers = known.where(F.col("is_payer")).orderBy(*order).limit(payers_k)
    everyone = known.orderBy(*order).limit(rest_k)
    return payers.unionByName(everyone).select("user_pseudo_id", "is_payer").distinct()


def event_timeline(gameplay: DataFrame, ads: DataFrame, purchases: DataFrame, users: DataFrame,
                   max_events: int = 500, gameplay_events: list[str] | None = None) -> DataFrame:
    """Merged, time-ordered events of the sampled players, capped at ``max_events``.

    ``users`` must be a bounded sample (it is broadcast). Ties on player and
    time are broken by event name and then every other column.
    """
    sample = F.broadcast(users.select("user_pseudo_id"))
    names = gameplay_events or EXPORTED_GAMEPLAY_EVENTS
    nul = F.lit(None)
    g = gameplay.where(F.col("event_name").isin(names)).join(sample, "user_pseudo_id", "left_semi").select(
        "user_pseudo_id", "event_timestamp_us", "event_name", "country",
        nul.cast("string").alias("placement"), nul.cast("double").alias("revenue_usd"),
        nul.cast("string").alias("product_id"), nul.cast("string").alias("payer_segment"),
    )
    a = ads.where(F.col("event_name") == "ad_impression").join(sample, "user_pseudo_id", "left_semi").select(
        "user_pseudo_id", "event_timestamp_us", "event_name", "country", "placement", "revenue_usd",
        nul.cast("string").alias("product_id"), nul.cast("string").alias("payer_segment"),
    )
    p = purchases.join(sample, "user_pseudo_id", "left_semi").select(
        "user_pseudo_id", "event_timestamp_us", F.lit("iap_purchase").alias("event_name"), "country",
        nul.cast("string").alias("placement"), F.col("price_usd").alias("revenue_usd"), "product_id",
        "payer_segment",
    )
    merged = g.unionByName(a).unionByName(p)
    return merged.orderBy(*[F.col(c).asc_nulls_first() for c in TIMELINE_COLUMNS]).limit(max_events)


def analytics_events(timeline: DataFrame, platform: str = "iOS", language: str = "en") -> DataFrame:
    """Timeline rows as payloads: property bags, millisecond time and an insert id."""
    return timeline.select(
        F.col("user_pseudo_id").alias("user_id"),
        F.col("event_name").alias("event_type"),
        F.floor(F.col("event_timestamp_us") / F.lit(1000)).cast("long").alias("time"),
        F.struct("placement", "revenue_usd", "product_id").alias("event_properties"),
        F.struct(
            F.nullif(F.col("country"), F.lit("")).alias("country"),
            F.nullif(F.col("payer_segment"), F.lit("")).alias("payer_segment"),
        ).alias("user_properties"),
        F.lit(platform).alias("platform"),
        F.lit(language).alias("language"),
        F.concat_ws("-", F.col("user_pseudo_id"), F.col("event_timestamp_us").cast("string")).alias("insert_id"),
    )


def drop_delivered(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payloads whose insert id has no delivery receipt; repeats stay."""
    return events.join(receipts.select("insert_id"), "insert_id", "left_anti").select(*events.columns)


def dedupe_events(events: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """One payload per insert id, none that was already delivered.

    Among payloads sharing an id the smallest one is kept, so reruns agree.
    """
    fresh = drop_delivered(events, receipts) if receipts is not None else events
    others = [c for c in events.columns if c != "insert_id"]
    best = fresh.groupBy("insert_id").agg(F.min(F.struct(*others)).alias("_p"))
    return best.select(*[F.col(f"_p.{c}").alias(c) for c in others], "insert_id").select(*events.columns)


def type_counts(events: DataFrame) -> DataFrame:
    """Payloads per event type."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
