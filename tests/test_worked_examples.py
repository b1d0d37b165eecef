"""Reports on a week of four players whose results were worked out by hand."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from ludometrics.functions import session_id
from ludometrics.operators import export, growth, marts, prediction, products, revenue_audit, staging
from ludometrics.plans import revenue_audit as plans
from ludometrics.schemas import AD_EVENTS, IAP_EVENTS
from ludometrics.sources.tables import LogTables
from tests.compare import assert_same_rows
from tests.test_units import _iap, _micros

D2, D3, D4, D5 = (dt.date(2026, 3, d) for d in (2, 3, 4, 5))


def test_greatest_label_is_a_players_segment(spark):
    rows = [("a", "minnow"), ("a", "whale"), ("a", None), ("b", None), (None, "dolphin")]
    got = marts.payer_segment_lookup(spark.createDataFrame(rows, "user_pseudo_id string, payer_segment string"))
    assert_same_rows(got.collect(), [("a", "whale"), ("b", None), (None, "dolphin")])


def test_anomalies_lie_more_than_half_off_the_median(spark):
    series = [(D2 + dt.timedelta(days=i), x) for i, x in enumerate([10.0] * 7 + [15.0, None, 15.1])]
    got = growth.metric_anomalies(spark.createDataFrame(series, "event_date date, m double"), ["m"]).collect()
    assert_same_rows(got, [("m", dt.date(2026, 3, 9), 15.0, 10.0, 0.5, False), ("m", dt.date(2026, 3, 11), 15.1, 10.0, 0.51, True)])


def test_sample_takes_payers_and_others_in_hash_order(spark):
    people = [(f"p{i}", i % 4 == 0) for i in range(40)]
    order = sorted(people, key=lambda p: hashlib.md5(p[0].encode()).hexdigest()[:13])
    got = export.stratified_user_sample(spark.createDataFrame([*people, (None, True)], "user_pseudo_id string, is_payer boolean"), 12).collect()
    assert_same_rows(got, {*[p for p in order if p[1]][:6], *order[:6]})


def test_ads_without_revenue_and_revenue_without_ads(spark):
    def row(name, sec, network="n", ecpm=20.0, session=1, user="u"):
        return _micros("2026-03-02", sec), "2026-03-02", user, session, name, "banner", "banner_1", "Canada", network, ecpm, None, True

    rows = [row("ad_impression", 1), row("ad_impression", 1, user=None), row("ad_impression", 2), row("ad_revenue", 9),  # the second repeats the first
            row("ad_revenue", 3, session=2), row("ad_impression", 4, ecpm=None), row("ad_impression", 5, None, None), row("ad_revenue", 5, None, None), row("ad_request", 6)]
    got = revenue_audit.ad_revenue_reconciliation(spark.createDataFrame(rows, AD_EVENTS)).collect()
    assert_same_rows(got, [(D2, "n", 3, 2, 2, 1, 0.02), (D2, None, 1, 1, 0, 0, 0.0)])


def test_bridge_from_one_week_to_the_next(spark):
    rows = [_iap("stays", "2026-03-02", 1.0, "whale"), _iap("stays", "2026-03-09", 3.5, None), _iap("leaves", "2026-03-08", 2.0, "whale"),
            _iap("leaves", "2026-03-23", 5.0, "minnow"), _iap("free", "2026-03-09", 0.0, None), _iap(None, "2026-04-20", 9.0, "whale")]
    got = revenue_audit.purchase_revenue_bridge(staging.stage_purchases(spark.createDataFrame(rows, IAP_EVENTS))).collect()
    weeks = [dt.date(2026, 3, d) for d in (2, 9, 16, 23)]
    assert_same_rows(got, [
        (weeks[0], "whale", 2, 3.0, 3.0, 0, 0, 0, 0), (weeks[1], "whale", 1, 3.5, 0, 0, 2.5, 1, 2.0), (weeks[2], "whale", 0, 0, 0, 0, 0, 1, 3.5), (weeks[3], "whale", 1, 5.0, 0, 5.0, 0, 0, 0),
        (weeks[0], "unlabelled", 0, 0, 0, 0, 0, 0, 0), (weeks[1], "unlabelled", 1, 0, 0, 0, 0, 0, 0), (weeks[2], "unlabelled", 0, 0, 0, 0, 0, 1, 0), (weeks[3], "unlabelled", 0, 0, 0, 0, 0, 0, 0)])


def test_sessions_lead_back_to_their_players(spark):
    ids = spark.createDataFrame([("a",), ("b",)], "user_pseudo_id string")
    own = spark.range(1).select(session_id(F.lit("a"), F.lit("2026-03-02"))).first()[0]
    sessions = spark.createDataFrame([("2026-03-02", own), ("2026-03-03", own), (None, own), ("2026-03-02", None)], "event_date string, ga_session_id long")
    assert_same_rows(revenue_audit.players_of_sessions(ids, sessions).collect(), [("2026-03-02", own, "a")])


def test_repaired_logs_hold_every_row_once_or_set_aside(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    counts = {r["source_table"]: r for r in plans.repair_revenue_logs(spark, root, f"file:{tmp_path}").collect()}
    for name, schema in (("ad_events", AD_EVENTS), ("iap_events", IAP_EVENTS)):
        clean, aside = spark.read.parquet(f"file:{tmp_path}/{name}"), spark.read.parquet(f"file:{tmp_path}/{name}_set_aside")
        assert [(f.name, f.dataType) for f in clean.schema] == [(f.name, f.dataType) for f in schema]
        assert clean.count() == clean.distinct().count() == counts[name]["clean_rows"]
        assert clean.where("user_pseudo_id IS NULL OR NOT is_synthetic").count() == aside.where("reason IS NULL").count() == 0
        assert aside.count() == counts[name]["set_aside_rows"]
        known = LogTables(spark, root).read(name).where("user_pseudo_id IS NOT NULL AND is_synthetic")
        assert known.exceptAll(known.distinct()).count() <= counts[name]["repeated_rows"] and known.subtract(clean).isEmpty()


def test_buyers_are_told_from_their_first_week_alone(spark):
    day = lambda n: D2 + dt.timedelta(days=n)
    players, daily = [], []
    for i in range(200):
        first = day(0 if i < 100 else 10)
        keen = i % 4 == 0
        players.append((f"p{i}", first))
        for n in range(7 if keen else 1):
            daily.append((f"p{i}", first + dt.timedelta(days=n), 5, 1, 0, 0.0, True, False))
        if keen and i % 8 == 0:
            daily.append((f"p{i}", first + dt.timedelta(days=7 + i % 14), 0, 0, 1, 4.99, False, True))
        daily.append((f"p{i}", first + dt.timedelta(days=21), 0, 0, 1, 99.0, False, True))  # too late to count
    table = spark.createDataFrame(daily, "user_pseudo_id string, event_date date, gameplay_event_count long, ad_impression_count long, iap_purchase_count long, "
                                         "iap_revenue_usd double, is_active_today boolean, is_paying_today boolean")
    people = spark.createDataFrame([*players, (None, D2)], "user_pseudo_id string, first_seen_date date")
    seen = prediction.first_days(people, table, days=7, ahead=14, known_until=day(30))
    got = prediction.buying_chances(seen, day(5), day(10), day(10)).collect()
    assert len(got) == 100 and {r["user_pseudo_id"] for r in got if r["bought"]} == {f"p{i}" for i in range(104, 200, 8)}
    keen = [r["score"] for r in got if int(r["user_pseudo_id"][1:]) % 4 == 0]
    assert min(keen) > 0.4 and max(r["score"] for r in got if int(r["user_pseudo_id"][1:]) % 4) < 0.1
    early = prediction.first_days(people, table, days=7, ahead=14, known_until=day(29))
    unknown = prediction.buying_chances(early, day(5), day(10), day(10)).collect()
    assert [r["score"] for r in sorted(unknown)] == [r["score"] for r in sorted(got)] and all(r["bought"] is None for r in unknown)
    assert {r["score"] for r in prediction.buying_chances(seen, day(-1), day(0), day(30)).collect()} == {0.0}
