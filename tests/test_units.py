"""Hand-built inputs with known answers, round trips and plan properties."""

import datetime as dt
import glob
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ludometrics.functions import hash13, session_id
from ludometrics.operators import export, marts, metrics as mx, quality as q, ranking, sampling, segments, staging
from ludometrics.schemas import AD_EVENTS, GAME_EVENTS, IAP_EVENTS
from ludometrics.sources.folders import FolderTable
from tests.compare import assert_same_rows

D = dt.date


def _micros(day: str, sec: int = 0) -> int:
    t = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)
    return int(t.timestamp() * 1_000_000)


def _game(user, day, name="level_start", country="Canada", sec=0, os_="Android", shard=None, params=None):
    return (_micros(day, sec), shard or day.replace("-", ""), name, user, "ANDROID", (country,),
            ("mobile", os_), ("(organic)", "organic", "store"), params or [])


def _ad(user, day, name, rev=None, country="Canada", placement="rewarded", ecpm=None, sec=0):
    return (_micros(day, sec), day, user, 1, name, placement, f"{placement}_1", country, None, ecpm, rev, True)


def _iap(user, day, price, segment, product="p", sec=0):
    return (_micros(day, sec), day, user, 1, "iap_purchase", product, "consumable_bundle", price, "Canada",
            segment, True)


def test_session_id_vector(spark):
    df = spark.createDataFrame([("u1", "2024-01-02")], "u string, d string")
    assert df.select(session_id("u", F.col("d"))).first()[0] == 5700624317267235616
    assert df.select(hash13(F.col("u"))).first()[0] == int("e4774cdda0793", 16)


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 5, 9, 40]], "s double")
    cuts = ranking.exact_percentiles(df, "s", {"w": 0.9, "d": 0.6}).first()
    assert cuts.w == pytest.approx(27.6) and cuts.d == pytest.approx(6.6)


def test_percent_rank_ties(spark):
    df = spark.createDataFrame([(v,) for v in [9.0, 5.0, 5.0, 0.0, 0.0]], "v double")
    r = {row.value: row.above / (row.n - 1) for row in ranking.value_ranks(df, "v").collect()}
    assert r == {9.0: 0.0, 5.0: 0.25, 0.0: 0.75}


def test_ranks_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    vals = [round(rnd.choice([0, 0, 0, rnd.uniform(-5, 5), rnd.lognormvariate(0, 3)]), 6) for _ in range(2000)]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(5)
    got = {row.value: (row.below, row.above) for row in ranking.value_ranks(df, "v").collect()}
    for v in set(vals):
        assert got[v] == (sum(x < v for x in vals), sum(x > v for x in vals))


def test_segments_exact_and_approx(spark):
    rows = [(f"u{i}", D(2026, 3, 2), 0.0, float(s), 0.0, True) for i, s in enumerate([1, 2, 5, 9, 40])]
    players = spark.createDataFrame(rows, "user_pseudo_id string, first_seen_date date, ltv_usd double, "
                                          "total_iap_revenue_usd double, total_ad_revenue_usd double, is_payer boolean")
    exact = Counter(r.payer_segment for r in segments.assign_payer_segments(players).collect())
    assert exact == {"whale": 1, "dolphin": 1, "minnow": 3}
    approx = segments.assign_payer_segments_approx(players).collect()
    assert len(approx) == 5


def test_exact_sample_is_exact_and_stable(spark):
    rows = [(i % 7, f"x{i % 3}") for i in range(3000)] + [(99, "hot")] * 2000  # many identical copies
    df = spark.createDataFrame(rows, "a int, b string")
    s1 = Counter(tuple(r) for r in sampling.exact_sample(df, 5, fraction=0.1).collect())
    s2 = Counter(tuple(r) for r in sampling.exact_sample(df.repartition(11), 5, fraction=0.1).collect())
    assert sum(s1.values()) == 500 and s1 == s2
    full = Counter(rows)
    assert all(full[k] >= v for k, v in s1.items())
    s3 = Counter(tuple(r) for r in sampling.exact_sample(df, 6, fraction=0.1).collect())
    assert s3 != s1


def test_folder_table_replace_append_partitions(spark):
    path = tempfile.mkdtemp(prefix="lm-test-")
    t = FolderTable(spark, path + "/t")
    a = spark.createDataFrame([(D(2026, 3, 1), "a"), (D(2026, 3, 2), "b")], "d date, v string")
    t.replace(a, partition_by="d")
    assert sorted(tuple(r) for r in t.read().select("d", "v").collect()) == [(D(2026, 3, 1), "a"), (D(2026, 3, 2), "b")]
    new = spark.createDataFrame([(D(2026, 3, 2), "c")], "d date, v string")
    t.replace_partitions(new, "d", ["2026-03-02", "2026-03-01"])
    assert [tuple(r) for r in t.read().select("d", "v").collect()] == [(D(2026, 3, 2), "c")]
    t.replace_partitions(new, "d", ["2026-03-02", "2026-03-01"])
    assert t.read().count() == 1
    assert [f for f in os.listdir(path + "/t") if f.startswith("d=")] == ["d=2026-03-02"]
    u = FolderTable(spark, path + "/u")
    u.append(a.select("v"))
    u.append(a.select("v"))
    assert u.read().count() == 4
    u.replace(a.select("v"))
    assert u.read().count() == 2


def test_event_batches_bounded_and_sparse(spark):
    from ludometrics.sources.batches import write_event_batches
    tl = spark.createDataFrame(
        [(f"u{i % 3}", 1_700_000_000_000_000 + i, "level_start", "Canada", None, None, None, None) for i in range(250)],
        "user_pseudo_id string, event_timestamp_us long, event_name string, country string, placement string, "
        "revenue_usd double, product_id string, payer_segment string")
    events = export.analytics_events(tl)
    dest = tempfile.mkdtemp(prefix="lm-test-") + "/batches"
    back = write_event_batches(spark, events, dest, 100)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in events.collect())
    write_event_batches(spark, events, dest, 100)  # a rewrite leaves only its own files
    files = glob.glob(dest + "/*.json")
    lines = [open(f).read().splitlines() for f in files]
    assert all(len(x) <= 100 for x in lines) and sum(map(len, lines)) == 250
    first = json.loads(lines[0][0])
    assert "placement" not in first["event_properties"] and "payer_segment" not in first["user_properties"]


def test_dedupe_and_receipts(spark):
    ev = spark.createDataFrame(
        [("u1", "a", 1, "u1-1"), ("u1", "b", 1, "u1-1"), ("u2", "a", 2, "u2-2")],
        "user_id string, event_type string, time long, insert_id string")
    rec = spark.createDataFrame([("u2-2",)], "insert_id string")
    out = export.dedupe_events(ev, rec).collect()
    assert [(r.insert_id, r.event_type) for r in out] == [("u1-1", "a")]


def test_check_types_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (2, "bad")], "k int, s string")
    rep = {r.check: r for r in q.run_row_checks(df, "t", [
        q.row_count(), q.not_null("s"), q.accepted_values("s", ["x"]), q.failed_rows("neg", F.col("k") < 0),
        q.row_count(1, 2),
    ]).collect()}
    assert rep["row_count_positive"].passed and not rep["not_null:s"].passed
    assert rep["accepted:s"].failed_rows == 1 and rep["neg"].passed and not rep["row_count_between"].passed
    assert q.unique(df, "t", ["k"]).first().failed_rows == 1
    empty = spark.createDataFrame([], "d date")
    cov = q.date_coverage(empty, "t", "d", D(2026, 1, 1), D(2026, 2, 1)).collect()
    assert all(r.passed and r.observed is None for r in cov)
    with pytest.raises(q.QualityCheckFailed):
        q.assert_passed(q.unique(df, "t", ["k"]))


def test_approx_segments_within_rank_error(spark, data_dir):
    from ludometrics.plans.context import Marts
    m = Marts(spark, os.path.join(data_dir, "sf0.01"))
    rows = segments.assign_payer_segments_approx(m.players).collect()
    exact = {r.user_pseudo_id: r.payer_segment for r in segments.assign_payer_segments(m.players).collect()}
    assert {r.user_pseudo_id: r.payer_segment for r in rows} == exact


def test_funnel_brute_force_with_time_limit(spark):
    from ludometrics.operators.growth import funnel
    game = [
        ("a", 10, "session_start"), ("a", 20, "level_complete"), ("a", 5, "level_complete"),
        ("b", 10, "session_start"), ("b", 10, "level_complete"),  # same microsecond does not advance
        ("c", 10, "session_start"), ("c", 500, "level_complete"),
    ]
    g = spark.createDataFrame(game, "user_pseudo_id string, event_timestamp_us long, event_name string")
    p = spark.createDataFrame([("a", 25), ("c", 600)], "user_pseudo_id string, event_timestamp_us long")
    no_limit = [r.users for r in funnel(g, p).orderBy("step_number").collect()]
    assert no_limit == [3, 2, 2]
    limited = [r.users for r in funnel(g, p, within_us=100).orderBy("step_number").collect()]
    assert limited == [3, 1, 1]


def test_skew_safe_join_equals_plain_join(spark):
    from ludometrics.operators.skew import skew_safe_join
    big = spark.createDataFrame([("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(50)] + [(None, 1)],
                                "k string, v long")
    small = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k2", "B"), (None, "N")], "k string, w string")
    got = sorted(tuple(r) for r in skew_safe_join(big, small, "k", share=0.01, salts=8).select("k", "v", "w").collect())
    exp = sorted(tuple(r) for r in big.join(small, "k").select("k", "v", "w").collect())
    assert got == exp and len(got) == 3002


def test_invariants_and_partitioning(spark, data_dir):
    from decimal import Decimal
    from ludometrics.plans.context import Marts
    root = os.path.join(data_dir, "odd")
    m = Marts(spark, root)
    t = m.tables
    # Revenue from known players is conserved from the logs to the player table.
    ad_rev = t.ad_events.where(F.col("user_pseudo_id").isNotNull() & (F.col("event_name") == "ad_revenue")).agg(
        F.sum(F.col("revenue_usd").cast("decimal(28,9)"))).first()[0] or Decimal(0)
    iap_rev = t.iap_events.where(F.col("user_pseudo_id").isNotNull()).agg(
        F.sum(F.col("price_usd").cast("decimal(28,9)"))).first()[0] or Decimal(0)
    ltv = m.players.agg(F.sum("ltv_usd")).first()[0]
    assert ltv == ad_rev + iap_rev
    # Grains are unique and retained never exceeds the cohort.
    assert m.daily.groupBy("event_date", "user_pseudo_id").count().where("count > 1").count() == 0
    assert m.players.groupBy("user_pseudo_id").count().where("count > 1").count() == 0
    assert m.cohorts.where(F.col("retained_users") > F.col("cohort_size")).count() == 0
    # Concentration bands add up to all players and all revenue.
    bands = mx.revenue_concentration(m.players).agg(F.sum("users"), F.sum("revenue_usd")).first()
    assert bands[0] == m.players.count() and bands[1] == ltv
    # Repartitioning the inputs changes nothing.
    shuffled = Marts(spark, root)
    shuffled.tables.read = (lambda orig: (lambda name: orig(name).repartition(13)))(shuffled.tables.read)
    for a, b in ((m.players, shuffled.players), (m.cohorts, shuffled.cohorts)):
        assert_same_rows(a.collect(), b.collect(), rel=0.0)


def test_shard_folders_read_only_the_range(spark):
    from ludometrics.sources.shards import read_shard_folders
    base = tempfile.mkdtemp(prefix="lm-shards-")
    for day in ["2026-03-09", "2026-03-10", "2026-03-12", "2026-03-20"]:
        sfx = day.replace("-", "")
        # The late row's timestamp is a day before its shard: its date must come from the folder.
        rows = [_game("u1", day, shard=sfx), _game("u2", "2026-03-01", shard=sfx)]
        spark.createDataFrame(rows, GAME_EVENTS).write.parquet(f"{base}/events_{sfx}")
    df = read_shard_folders(spark, base, "2026-03-10", "2026-03-15")
    got = Counter(r.event_date for r in df.collect())
    assert got == {D(2026, 3, 10): 2, D(2026, 3, 12): 2}
    files = df.inputFiles()
    assert files and all(("20260310" in f) or ("20260312" in f) for f in files)


def test_quality_run_reports_then_fails(spark, data_dir):
    from ludometrics.plans.quality import run_quality_scan
    root = os.path.join(data_dir, "odd")
    report_path = tempfile.mkdtemp(prefix="lm-quality-") + "/report"
    with pytest.raises(q.QualityCheckFailed):
        run_quality_scan(spark, root, report_path)
    written = spark.read.parquet(report_path)
    assert written.count() == 27 and written.where(~F.col("passed")).count() > 0


def test_relationships_finds_orphans(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    row = q.relationships(child, parent, "k", "child").first()
    assert (row.failed_rows, row.passed) == (2, False)
    assert q.relationships(child.where("k = 'a'"), parent, "k", "child").first().passed


def test_heavy_aggregations_are_hash_based(spark, data_dir):
    from ludometrics.plans.context import Marts
    m = Marts(spark, os.path.join(data_dir, "sf0.01"))
    # Strings are picked with a sort-based aggregate only after the reduction by
    # (group, string): the aggregate next to each file scan is hash-based.
    for table in (m.daily, m.players):
        nearest, scans = None, 0
        for line in table._jdf.queryExecution().executedPlan().toString().split("\n"):
            if "Aggregate" in line:
                nearest = line
            elif "FileScan" in line:
                scans += 1
                assert "HashAggregate" in nearest
        assert scans >= 3


def test_check_result_criteria(spark):
    df = spark.createDataFrame([("whale", 1.0), ("minnow", 2.0)], "payer_segment string, v double")
    rows = {r.check: r.passed for r in q.check_result(
        df, "t", row_count_exact=2, row_count_max=1, label_column="payer_segment",
        labels=["whale", "dolphin"], column_count=2).collect()}
    assert rows == {"row_count_exact": True, "row_count_max": False, "labels:payer_segment": False,
                    "column_count": True}
    one = spark.createDataFrame([(0.2756,)], "arpdau double")
    assert q.check_result(one, "t", column="arpdau", approx=0.2760, tolerance=0.001).first().passed


def test_raw_loads_replace_append_and_skip_empty(spark):
    from ludometrics.sources.raw_logs import read_loaded, write_raw
    dest = tempfile.mkdtemp(prefix="lm-raw-") + "/ads"
    rows = spark.createDataFrame([_ad("u1", "2026-03-02", "ad_request"), _ad(None, "2026-03-02", "ad_request")],
                                 AD_EVENTS)
    assert write_raw(spark, rows, dest, AD_EVENTS, "replace")
    assert write_raw(spark, rows, dest, AD_EVENTS, "append")
    assert read_loaded(spark, dest, AD_EVENTS).count() == 4
    assert not write_raw(spark, rows.limit(0), dest, AD_EVENTS, "replace")
    assert read_loaded(spark, dest, AD_EVENTS).count() == 4
    write_raw(spark, rows, dest, AD_EVENTS, "replace")
    back = read_loaded(spark, dest, AD_EVENTS)
    assert back.schema == AD_EVENTS and back.count() == 2
    assert glob.glob(dest + "/*.snappy.parquet") and spark.read.parquet(dest).count() == 2
    assert read_loaded(spark, dest + "-never", AD_EVENTS).count() == 0


def test_snapshots_copy_and_replace(spark):
    from ludometrics.sources.snapshots import snapshot_tables
    dest = tempfile.mkdtemp(prefix="lm-snap-")
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    first = {r.snapshot_name: r.row_count for r in snapshot_tables(spark, {"raw__a": a}, dest).collect()}
    second = {r.snapshot_name: r.row_count for r in snapshot_tables(spark, {"raw__a": a.limit(1)}, dest).collect()}
    assert first == {"raw__a": 3} and second == {"raw__a": 1}
    assert FolderTable(spark, dest + "/raw__a").read().count() == 1


def test_refresh_reads_and_rewrites_only_its_dates(spark):
    from ludometrics.plans.jobs import logs_of_dates, refresh_dates
    from ludometrics.sources.tables import LogTables
    base = tempfile.mkdtemp(prefix="lm-refresh-")

    def logs(game, ads):
        spark.createDataFrame(game, GAME_EVENTS).write.mode("overwrite").parquet(f"{base}/game_events.parquet")
        spark.createDataFrame(ads, AD_EVENTS).write.mode("overwrite").parquet(f"{base}/ad_events.parquet")

    spark.createDataFrame([], IAP_EVENTS).write.parquet(f"{base}/iap_events.parquet")
    tables, fact = LogTables(spark, base), FolderTable(spark, f"{base}/out/revenue_daily")
    days = [D(2026, 3, 2), D(2026, 3, 3), D(2026, 3, 4)]
    logs([_game("a", "2026-03-02"), _game("a", "2026-03-03")], [_ad("b", "2026-03-04", "ad_revenue", rev=0.5)])
    fact.replace(marts.report(marts.revenue_daily(*logs_of_dates(tables, days))), partition_by="event_date")
    untouched = os.listdir(f"{base}/out/revenue_daily/event_date=2026-03-02")
    # One more event on each of the first two dates; the third date is gone.
    logs([_game("a", "2026-03-02")] * 2 + [_game("a", "2026-03-03")] * 2, [])
    for _ in range(2):
        refresh_dates(fact, tables, days[1:])
        rows = spark.read.parquet(f"{base}/out/revenue_daily").select("event_date", "user_pseudo_id", "gameplay_event_count").collect()
        assert sorted(map(tuple, rows)) == [(days[0], "a", 1), (days[1], "a", 2)]
    assert os.listdir(f"{base}/out/revenue_daily/event_date=2026-03-02") == untouched
    for log, column in zip(logs_of_dates(tables, days[1:]), ("shard_suffix", "event_date", "event_date")):
        pushed = [x for x in log._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1:]]
        assert pushed and f"In({column}" in pushed[0]


def test_hourly_trend_shows_the_first_silent_hour(spark):
    from ludometrics.operators.growth import hourly_purchase_trend
    rows = [_iap("a", "2026-03-02", 2.0, "minnow", sec=10), _iap("a", "2026-03-02", 1.0, "minnow", sec=3599),
            _iap(None, "2026-03-02", 4.0, "minnow", sec=3600)]
    brazil = list(_iap("b", "2026-03-02", 1.0, "minnow"))
    brazil[8] = "Brazil"
    log = staging.stage_purchases(spark.createDataFrame([*rows, tuple(brazil)], IAP_EVENTS))
    out = marts.report(hourly_purchase_trend(log)).withColumn("h", F.unix_micros("hour_start")).orderBy("h", "country").drop("hour_start").collect()
    first, second = _micros("2026-03-02"), _micros("2026-03-02", 3600)
    assert [(r.h, r.country, r.buyers, r.purchases, r.revenue_usd, r.revenue_share, r.purchases_change, r.revenue_change_usd) for r in out] == [
        (first, "Brazil", 1, 1, 1.0, 0.25, 1, 1.0), (first, "Canada", 1, 2, 3.0, 0.75, 2, 3.0),
        (second, "Brazil", 0, 0, 0.0, 0.0, -1, -1.0), (second, "Canada", 0, 1, 4.0, 1.0, -1, 1.0)]


def test_segment_and_tier_splits_add_up(spark, data_dir):
    from ludometrics.plans import growth as reports, metrics as mp
    root = os.path.join(data_dir, "odd")
    days = {r.event_date: r.dau for r in mp.arpdau_daily(spark, root).collect() if r.dau}
    split = reports.arpdau_breakdown_by_segment(spark, root).groupBy("split_by", "event_date").agg(F.sum("dau").alias("dau")).collect()
    for by in ("payer_segment", "country_tier"):
        assert {r.event_date: r.dau for r in split if r.split_by == by and r.dau} == days
