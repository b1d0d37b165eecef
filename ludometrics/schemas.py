"""Fixed schemas of the raw logs, lookups and marts.

Raw logs are read with an explicit schema so that a scan never infers types
and only the projected columns (and nested fields) are read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


GAME_EVENTS = _struct(
    ("event_timestamp", LongType()),
    ("shard_suffix", StringType()),
    ("event_name", StringType()),
    ("user_pseudo_id", StringType()),
    ("platform", StringType()),
    ("geo", _struct(("country", StringType()))),
    ("device", _struct(("category", StringType()), ("operating_system", StringType()))),
    (
        "traffic_source",
        _struct(("name", StringType()), ("medium", StringType()), ("source", StringType())),
    ),
    (
        "event_params",
        ArrayType(
            _struct(
                ("key", StringType()),
                ("value", _struct(("string_value", StringType()), ("int_value", LongType()))),
            )
        ),
    ),
)

# The ad log's twelve columns, in load order.
AD_EVENTS = _struct(
    ("event_timestamp_us", LongType()),
    ("event_date", StringType()),
    ("user_pseudo_id", StringType()),
    ("ga_session_id", LongType()),
    ("event_name", StringType()),
    ("placement", StringType()),
    ("ad_unit", StringType()),
    ("country", StringType()),
    ("ad_network", StringType()),
    ("ecpm_usd", DoubleType()),
    ("revenue_usd", DoubleType()),
    ("is_synthetic", BooleanType()),
)

# The purchase log's eleven columns, in load order.
IAP_EVENTS = _struct(
    ("event_timestamp_us", LongType()),
    ("event_date", StringType()),
    ("user_pseudo_id", StringType()),
    ("ga_session_id", LongType()),
    ("event_name", StringType()),
    ("product_id", StringType()),
    ("product_category", StringType()),
    ("price_usd", DoubleType()),
    ("country", StringType()),
    ("payer_segment", StringType()),
    ("is_synthetic", BooleanType()),
)

EXPORT_RECEIPTS = _struct(
    ("insert_id", StringType()),
    ("user_id", StringType()),
    ("event_type", StringType()),
    ("sent_at", TimestampType()),
    ("batch_id", LongType()),
)

COUNTRY_TIERS = _struct(("country", StringType()), ("tier", IntegerType()))

RATE_CARD = _struct(
    ("ad_unit", StringType()),
    ("placement", StringType()),
    ("tier", IntegerType()),
    ("fill_rate", DoubleType()),
    ("ecpm_usd", DoubleType()),
)

PRODUCTS = _struct(
    ("product_id", StringType()),
    ("product_category", StringType()),
    ("price_usd", DoubleType()),
    ("on_sale", BooleanType()),
)

RAW_TABLES: dict[str, StructType] = {
    "game_events": GAME_EVENTS,
    "ad_events": AD_EVENTS,
    "iap_events": IAP_EVENTS,
    "export_receipts": EXPORT_RECEIPTS,
    "country_tiers": COUNTRY_TIERS,
    "rate_card": RATE_CARD,
    "products": PRODUCTS,
}

# Analytics export payload: two property bags and an idempotency key.
EXPORT_EVENT = _struct(
    ("user_id", StringType()),
    ("event_type", StringType()),
    ("time", LongType()),
    (
        "event_properties",
        _struct(("placement", StringType()), ("revenue_usd", DoubleType()), ("product_id", StringType())),
    ),
    ("user_properties", _struct(("country", StringType()), ("payer_segment", StringType()))),
    ("platform", StringType()),
    ("language", StringType()),
    ("insert_id", StringType()),
)

REVENUE_DAILY_COLUMNS = [
    "event_date",
    "user_pseudo_id",
    "country",
    "gameplay_event_count",
    "ad_request_count",
    "ad_impression_count",
    "ad_revenue_usd",
    "iap_purchase_count",
    "iap_revenue_usd",
    "total_revenue_usd",
    "is_active_today",
    "is_paying_today",
]

PLAYERS_COLUMNS = [
    "user_pseudo_id",
    "country",
    "first_seen_date",
    "last_seen_date",
    "days_active",
    "total_ad_revenue_usd",
    "total_iap_revenue_usd",
    "ltv_usd",
    "total_iap_purchases",
    "first_purchase_date",
    "is_payer",
    "payer_segment",
]

RETENTION_COHORTS_COLUMNS = [
    "cohort_date",
    "day_offset",
    "cohort_size",
    "retained_users",
    "retention_rate",
]
