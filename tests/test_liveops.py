"""Live-operations reports against plain Python over the same rows, and the jobs that keep their tables."""

import datetime as dt
import math
import os
import statistics
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ludometrics.operators import  marts
from ludometrics.plans import jobs
from ludometrics.plans import liveops as plans
from ludometrics.plans.context import Marts
from ludometrics.schemas import AD_EVENTS, GAME_EVENTS, IAP_EVENTS
from ludometrics.sources.releases import Releases
from ludometrics.streaming.ad_fill import read_ad_fill, run_ad_fill_monitor
from tests.compare import assert_same_rows
from tests.test_units import _ad, _game, _iap

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def m(spark, data_dir):
    """Marts of tables with NULL players, repeated rows and late rows."""
    return Marts(spark, os.path.join(data_dir, "odd"), share=True)


@pytest.fixture(scope="module")
def days(m):
    return [r.asDict() for r in marts.report(m.daily).collect()]


@pytest.fixture(scope="module")
def by_player(days):
    found = defaultdict(list)
    for r in sorted(days, key=lambda r: r["event_date"]):
        if r["user_pseudo_id"] is not None:
            found[r["user_pseudo_id"]].append(r)
    return found


def test_late_days_are_added_once_and_give_the_retention_of_a_rebuild(spark, m, by_player):
    out = tempfile.mkdtemp(prefix="lm-activity-")
    want = [(p, own[0]["event_date"], [r["event_date"] for r in own if r["is_active_today"]]) for p, own in by_player.items()]
    assert_same_rows(plans.refresh_player_activity(spark, m.root, out).collect(), want)
    assert_same_rows(spark.read.parquet(f"{out}/retention_cohorts").collect(), m.cohorts.collect())
    stored = plans.StoredActivity(spark, f"{out}/player_activity")
    player = want[0][0]
    files = lambda: {g: sorted(os.listdir(f"{out}/player_activity/{g}")) for g in os.listdir(f"{out}/player_activity") if "=" in g}
    before = files()
    stored.add(m.daily.where(F.col("user_pseudo_id") == player))
    assert_same_rows(stored.read().collect(), want)
    assert sum(before[g] != own for g, own in files().items()) == 1  # other groups keep their files


def test_hours_of_ad_delivery_survive_a_restart_and_late_rows(spark):
    base = tempfile.mkdtemp(prefix="lm-adfill-")
    card = spark.createDataFrame([("rewarded_1", 0.5)], "ad_unit string, fill_rate double")
    run = lambda: run_ad_fill_monitor(spark, f"{base}/ads", card, f"{base}/out", f"{base}/progress", max_files_per_trigger=1)
    add = lambda rows: spark.createDataFrame(rows, AD_EVENTS).coalesce(1).write.mode("append").parquet(f"{base}/ads")
    assert read_ad_fill(spark, f"{base}/out").count() == 0
    add([_ad("u", "2026-03-05", "ad_request", sec=3599), _ad(None, "2026-03-05", "ad_impression", sec=3600), _ad("u", "2026-03-05", "ad_revenue")])
    run()
    add([_ad("u", "2026-03-05", "ad_request", sec=10), _ad("u", "2026-03-05", "ad_request", sec=10, placement="banner")])
    add([_ad("u", "2026-03-05", "ad_impression", sec=3599)])
    run()
    run()
    hour = dt.datetime(2026, 3, 5)
    want = [(hour, "rewarded_1", 2, 1, 0.5, 0.0), (hour + dt.timedelta(hours=1), "rewarded_1", 0, 1, None, -1.0), (hour, "banner_1", 1, 0, 0.0, None)]
    assert_same_rows(read_ad_fill(spark, f"{base}/out").collect(), want)


def test_hours_of_ad_delivery_are_counted_by_many_tasks(spark):
    base = tempfile.mkdtemp(prefix="lm-adfill-")
    card = spark.createDataFrame([("rewarded_1", 0.5)], "ad_unit string, fill_rate double").coalesce(1)
    spark.createDataFrame([_ad("u", "2026-03-05", "ad_request", sec=3600 * n) for n in range(24)], AD_EVENTS).coalesce(1).write.parquet(f"{base}/ads")
    query = run_ad_fill_monitor(spark, f"{base}/ads", card, f"{base}/out", f"{base}/progress")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in {s.numTasks for s in stages if s}
    assert read_ad_fill(spark, f"{base}/out").count() == 24


@pytest.fixture
def clean_logs(spark, data_dir):
    """Made-up logs that pass every check, and a function that writes one of them again."""
    root = tempfile.mkdtemp(prefix="lm-clean-")
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    write("game_events", [_game(f"p{i}", day) for i in range(100) for day in ("2026-03-03", "2026-05-03")], GAME_EVENTS)
    write("ad_events", [_ad("p1", "2026-03-03", "ad_request")], AD_EVENTS)
    write("iap_events", [_iap("p1", "2026-03-03", 9.99, "whale"), _iap("p2", "2026-03-03", 0.99, "minnow"), _iap("p3", "2026-03-03", 2.99, "dolphin")], IAP_EVENTS)
    spark.read.parquet(os.path.join(data_dir, "odd/products.parquet")).write.parquet(f"{root}/products.parquet")
    return root, write


def test_published_sets_are_never_mixed(spark):
    releases = Releases(spark, tempfile.mkdtemp(prefix="lm-releases-"))
    with pytest.raises(FileNotFoundError):
        releases.read("a")
    folders = []
    for n in range(4):
        folders.append(releases.new())
        for table in ("a", "b"):
            spark.range(n, n + 1).write.parquet(f"{folders[-1]}/{table}")
            assert {releases.read(t).first()[0] for t in ("a", "b")} == {n - 1} if n else releases.live() is None
        releases.publish(folders[-1])
    assert [releases.files.exists(f) for f in folders] == [False, False, True, True]
