"""The daily quality scan and the mart column tests.

The scan checks two raw logs (ads, purchases) and the three marts. Row-level
checks of one table share one aggregation over it; bands for row counts are
dataset-specific and are opt-in parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.functions import money
from ludometrics.operators import metrics as mx
from ludometrics.operators import quality as q
from ludometrics.operators.marts import report
from ludometrics.plans.context import Marts

RAW_SEGMENTS = ["whale", "dolphin", "minnow"]
PLAYER_SEGMENTS = ["whale", "dolphin", "minnow", "non_payer"]
COVERAGE_STARTS_BY = dt.date(2026, 3, 6)
COVERAGE_ENDS_FROM = dt.date(2026, 5, 2)
WHALE_SHARE_BAND = (0.60, 0.85)
CONVERSION_BAND = (0.02, 0.05)

TABLE_ORDER = ["ad_events", "iap_events", "revenue_daily", "players", "retention_cohorts"]


def _tables(m: Marts) -> dict[str, DataFrame]:
    return {
        "ad_events": m.tables.ad_events,
        "iap_events": m.tables.iap_events,
        "revenue_daily": m.daily,
        "players": m.players,
        "retention_cohorts": m.cohorts,
    }


def _row_checks(category: str, bands: dict[str, tuple[int, int]] | None = None) -> dict[str, list[q.RowCheck]]:
    """Row-level checks of one category per table."""
    if category == "row_count":
        out = {t: [q.row_count()] for t in TABLE_ORDER}
        for t, (lo, hi) in (bands or {}).items():
            out[t].append(q.row_count(lo, hi))
        return out
    if category == "not_null":
        return {
            "ad_events": [q.not_null("user_pseudo_id"), q.not_null("event_timestamp_us")],
            "iap_events": [q.not_null("user_pseudo_id"), q.not_null("price_usd")],
            "revenue_daily": [q.not_null("user_pseudo_id"), q.not_null("event_date")],
            "players": [q.not_null("payer_segment")],
            "retention_cohorts": [q.not_null("retention_rate")],
        }
    if category == "accepted":
        return {
            "iap_events": [q.accepted_values("payer_segment", RAW_SEGMENTS)],
            "players": [q.accepted_values("payer_segment", PLAYER_SEGMENTS)],
        }
    if category == "failed":
        return {
            "ad_events": [q.failed_rows("synthetic_flag", F.col("is_synthetic") == F.lit(False))],
            "revenue_daily": [q.failed_rows(
                "non_negative_revenue",
                (F.col("ad_revenue_usd") < 0) | (F.col("iap_revenue_usd") < 0) | (F.col("total_revenue_usd") < 0),
            )],
            "players": [q.failed_rows("payer_flag", F.col("is_payer") != F.col("first_purchase_date").isNotNull())],
            "retention_cohorts": [
                q.failed_rows("rate_in_range", (F.col("retention_rate") < 0) | (F.col("retention_rate") > 1)),
                q.failed_rows("day0_full", (F.col("day_offset") == 0) & (F.col("retention_rate") < 0.999)),
            ],
        }
    raise ValueError(category)


def _run(m: Marts, groups: list[dict[str, list[q.RowCheck]]]) -> list[DataFrame]:
    tables = _tables(m)
    merged: dict[str, list[q.RowCheck]] = {}
    for g in groups:
        for t, checks in g.items():
            merged.setdefault(t, []).extend(checks)
    return [q.run_row_checks(tables[t], t, merged[t]) for t in TABLE_ORDER if t in merged]


def _cents(c):
    return F.round(money(c), 2)


def _price_check(m: Marts) -> DataFrame:
    on_sale = m.tables.products.where(F.col("on_sale"))
    return q.accepted_lookup(m.tables.iap_events, "iap_events", "price_usd", on_sale, "price_usd", _cents)


def _unique_checks(m: Marts) -> list[DataFrame]:
    return [q.unique(m.daily, "revenue_daily", ["event_date", "user_pseudo_id"]),
            q.unique(m.players, "players", ["user_pseudo_id"])]


def _metric_checks(m: Marts) -> list[DataFrame]:
    raw = report(mx.whale_share(m.tables.iap_events, "price_usd"))
    conv = mx.paying_conversion(m.players)
    return [
        q.metric_between(raw, "whale_share", "iap_events", "whale_share_band", *WHALE_SHARE_BAND),
        q.metric_between(conv, "conversion_rate", "players", "conversion_band", *CONVERSION_BAND),
    ]


def _coverage(m: Marts) -> DataFrame:
    return q.date_coverage(m.daily, "revenue_daily", "event_date", COVERAGE_STARTS_BY, COVERAGE_ENDS_FROM)


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Every checked table is non-empty."""
    return q.union_reports(_run(Marts(spark, root, share=True), [_row_checks("row_count")]))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Required columns have no NULLs."""
    return q.union_reports(_run(Marts(spark, root, share=True), [_row_checks("not_null")]))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Mart keys are unique."""
    return q.union_reports(_unique_checks(Marts(spark, root, share=True)))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Prices come from the price list and segment labels from their vocabularies."""
    m = Marts(spark, root, share=True)
    return q.union_reports([_price_check(m), *_run(m, [_row_checks("accepted")])])


def check_failed_rows(spark: SparkSession, root: str) -> DataFrame:
    """No row meets a fail condition."""
    return q.union_reports(_run(Marts(spark, root, share=True), [_row_checks("failed")]))


def check_metric_between(spark: SparkSession, root: str) -> DataFrame:
    """Raw whale share and paying conversion lie in their bands."""
    return q.union_reports(_metric_checks(Marts(spark, root, share=True)))


def check_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The daily fact covers the expected window."""
    return _coverage(Marts(spark, root))


def quality_scan(spark: SparkSession, root: str, row_count_bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """The full report of every check; see ``run_quality_scan`` for the failing job."""
    return scan(Marts(spark, root, share=True), row_count_bands)


def scan(m: Marts, row_count_bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Every check on the raw logs and marts of ``m``."""
    row_level = _run(m, [_row_checks(c, row_count_bands) if c == "row_count" else _row_checks(c)
                         for c in ("row_count", "not_null", "accepted", "failed")])
    return q.union_reports([*row_level, _price_check(m), *_unique_checks(m), *_metric_checks(m), _coverage(m)])


def run_quality_scan(spark: SparkSession, root: str, report_path: str | None = None,
                     row_count_bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Evaluate every check, write the report, then raise if any check failed."""
    rep = quality_scan(spark, root, row_count_bands)
    if report_path:
        rep.coalesce(1).write.mode("errorifexists").parquet(report_path)
        rep = spark.read.parquet(report_path)
    return q.assert_passed(rep)


def mart_column_tests(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen column tests declared on the marts."""
    m = Marts(spark, root, share=True)
    return q.union_reports([
        q.column_tests(m.daily, "revenue_daily",
                       ["event_date", "user_pseudo_id", "total_revenue_usd", "is_active_today", "is_paying_today"]),
        q.column_tests(m.players, "players", ["user_pseudo_id", "ltv_usd", "is_payer", "payer_segment"],
                       unique_cols=["user_pseudo_id"], accepted={"payer_segment": PLAYER_SEGMENTS}),
        q.column_tests(m.cohorts, "retention_cohorts", ["cohort_date", "day_offset", "cohort_size", "retention_rate"]),
    ])


def check_result(spark: SparkSession, root: str) -> DataFrame:
    """Analyst query results checked against their structural expectations."""
    m = Marts(spark, root, share=True)
    return q.union_reports([
        q.check_result(report(mx.arpdau_pooled(m.daily)), "arpdau_pooled", row_count_exact=1, column_count=3),
        q.check_result(mx.paying_conversion(m.players), "paying_conversion", row_count_exact=1, column_count=3),
        q.check_result(mx.retention_at(m.cohorts, 7), "retention_at", row_count_exact=1, column_count=4),
        q.check_result(mx.retention_curve(m.cohorts), "retention_curve", row_count_min=1, row_count_max=31,
                       column_count=4),
        q.check_result(report(mx.segment_summary(m.players)), "segment_summary", row_count_max=4,
                       label_column="payer_segment", labels=PLAYER_SEGMENTS, column_count=5),
        q.check_result(report(mx.top_countries(m.players, 5)), "top_countries", row_count_max=5, column_count=3),
        q.check_result(report(mx.revenue_concentration(m.players)), "revenue_concentration", row_count_max=5,
                       column_count=5),
    ])
