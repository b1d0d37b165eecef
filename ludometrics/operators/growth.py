"""Growth and live-ops reports: windowed LTV, ARPDAU by payer status, weekly
purchase trend, anomaly flags, retention split by a player attribute, the
ordered funnel and the first-session profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludometrics.functions import MONEY, money, money_sum, ratio
from ludometrics.operators.marts import activity_horizon, retained_counts
from ludometrics.operators.skew import skew_safe_join

LTV_HORIZONS = [7, 30, 90, 365]


def windowed_ltv(spark: SparkSession, players_df: DataFrame, daily: DataFrame,
                 horizons: list[int] | None = None) -> DataFrame:
    """Revenue within h days of first seen, for fully observed windows only.

    One join of the daily fact to first-seen dates and one aggregation keyed by
    player compute every horizon at once; the (player, horizon) rows are then
    unpivoted and censored at the activity horizon.
    """
    hs = sorted(horizons or LTV_HORIZONS)
    firsts = players_df.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "first_seen_date")
    d = F.datediff("event_date", "first_seen_date")
    per_user = (
        daily.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", "event_date", "total_revenue_usd")
        .join(firsts, "user_pseudo_id")
        .groupBy("user_pseudo_id", "first_seen_date")
        .agg(*[money_sum(F.when(d < h, F.col("total_revenue_usd"))).alias(f"h{h}") for h in hs])
    )
    stacked = per_user.select(
        "user_pseudo_id",
        "first_seen_date",
        F.explode(F.array(*[
            F.struct(F.lit(h).cast("int").alias("horizon_days"), F.col(f"h{h}").alias("ltv_usd")) for h in hs
        ])).alias("x"),
    )
    horizon = F.broadcast(activity_horizon(daily))
    out = stacked.crossJoin(horizon).where(
        F.date_add("first_seen_date", F.col("x.horizon_days") - 1) <= F.col("horizon")
    )
    return out.select(
        "user_pseudo_id",
        F.col("x.horizon_days").alias("horizon_days"),
        F.coalesce(F.col("x.ltv_usd"), F.lit(0).cast(MONEY)).alias("ltv_usd"),
    )


def arpdau_breakdown(daily: DataFrame, by: str = "is_payer", attributes: DataFrame | None = None) -> DataFrame:
    """Daily ARPDAU split into ad and purchase parts per player group, with day-on-day change.

    By default the group is lifetime payer status (a player with any paying
    day), derived from the daily fact with a window keyed by player (one
    shuffle; a player has at most one row per day) instead of joining the
    player table. Other groupings (segment, country, tier) come from
    ``attributes``, a table of ``user_pseudo_id`` and the column ``by``.
    """
    known = daily.where(F.col("user_pseudo_id").isNotNull())
    if attributes is None:
        flagged = known.withColumn(by, F.max("is_paying_today").over(Window.partitionBy("user_pseudo_id")))
    else:
        flagged = known.join(attributes.select("user_pseudo_id", by), "user_pseudo_id", "left")
    agg = flagged.groupBy("event_date", by).agg(
        F.count_if(F.col("is_active_today")).alias("dau"),
        money_sum("ad_revenue_usd").alias("ad"),
        money_sum("iap_revenue_usd").alias("iap"),
        money_sum("total_revenue_usd").alias("total"),
    )
    arpdau = ratio(F.col("total"), F.col("dau"))
    # One row per (date, group): each group's series is short.
    prev = F.lag(arpdau).over(Window.partitionBy(by).orderBy("event_date"))
    return agg.select(
        "event_date",
        by,
        "dau",
        ratio(F.col("ad"), F.col("dau")).alias("ad_arpdau_usd"),
        ratio(F.col("iap"), F.col("dau")).alias("iap_arpdau_usd"),
        arpdau.alias("arpdau_usd"),
        (arpdau - prev).alias("arpdau_change_usd"),
    )


def purchase_trend(purchases: DataFrame, by: str = "country", period: str = "week") -> DataFrame:
    """Buyers, purchases, revenue and share per period and ``by`` value, with change.

    The change compares with the same ``by`` value one period earlier, and is
    NULL when that period has no row.
    """
    start = F.to_date(F.date_trunc(period, F.col("event_date").cast("timestamp")))
    rows = purchases.select(start.alias("week_start"), by, "user_pseudo_id", "price_usd")
    buyers = (
        rows.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("week_start", by, "user_pseudo_id").agg(F.lit(1).alias("_one"))
        .groupBy("week_start", by).agg(F.count(F.lit(1)).alias("buyers"))
    )
    totals = rows.groupBy("week_start", by).agg(
        F.count(F.lit(1)).alias("purchases"), money_sum("price_usd").alias("revenue_usd")
    )
    agg = totals.join(buyers, ["week_start", by], "left")
    week_total = F.sum("revenue_usd").over(Window.partitionBy("week_start"))
    ordered = Window.partitionBy(by).orderBy("week_start")
    prev_week, prev_rev = F.lag("week_start").over(ordered), F.lag("revenue_usd").over(ordered)
    step = 7 if period == "week" else 1
    change = F.when(prev_week == F.date_sub("week_start", step), F.col("revenue_usd") - prev_rev)
    return agg.select(
        "week_start",
        by,
        F.coalesce(F.col("buyers"), F.lit(0).cast("long")).alias("buyers"),
        "purchases",
        "revenue_usd",
        ratio(F.col("revenue_usd"), week_total).alias("revenue_share"),
        change.cast(MONEY).alias("revenue_change_usd"),
    )


def hourly_purchase_trend(purchases: DataFrame) -> DataFrame:
    """Purchases per UTC hour and country with the change on the hour before.

    A country's first hour without purchases appears with zeros, so the start of
    an outage shows; no row lies after the last hour of the log.
    """
    hour = 3_600_000_000
    at = (F.col("event_timestamp_us") - F.pmod(F.col("event_timestamp_us"), F.lit(hour))).alias("at")
    per_buyer = purchases.groupBy(at, "country", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("purchases"), money_sum("price_usd").alias("revenue"))
    now = per_buyer.groupBy("at", "country").agg(
        F.count("user_pseudo_id").alias("buyers"), F.sum("purchases").alias("purchases"), money_sum("revenue").alias("revenue"))
    nothing = F.lit(0).cast("long")
    # Each hour counts for itself and, as the value before, for the next one.
    own = F.struct(F.col("at"), "buyers", "purchases", "revenue", nothing.alias("purchases_before"), money(F.lit(0)).alias("revenue_before"))
    following = F.struct((F.col("at") + hour).alias("at"), nothing.alias("buyers"), nothing.alias("purchases"), money(F.lit(0)).alias("revenue"),
                         F.col("purchases").alias("purchases_before"), F.col("revenue").alias("revenue_before"))
    last = purchases.agg(F.max(at).alias("last"))
    hours = now.select("country", F.explode(F.array(own, following)).alias("x")).select("country", "x.*").groupBy("at", "country").agg(
        *[F.sum(c).alias(c) for c in ("buyers", "purchases", "purchases_before")], *[money_sum(c).alias(c) for c in ("revenue", "revenue_before")])
    hours = hours.crossJoin(F.broadcast(last)).where(F.col("at").isNull() | (F.col("at") <= F.col("last")))
    return hours.select(
        F.timestamp_micros("at").alias("hour_start"), "country", "buyers", "purchases", F.col("revenue").alias("revenue_usd"),
        ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("at"))).alias("revenue_share"),
        (F.col("purchases") - F.col("purchases_before")).alias("purchases_change"),
        money(F.col("revenue") - F.col("revenue_before")).alias("revenue_change_usd"),
    )


def retention_curve_by(players_df: DataFrame, daily: DataFrame, by: str, max_offset: int = 30) -> DataFrame:
    """Size-weighted retention per day offset for each value of the player column ``by``."""
    cohorts = retention_by(players_df, daily, players_df, [by], max_offset)
    totals = cohorts.groupBy(by, "day_offset").agg(
        F.sum("cohort_size").alias("cohort_size_total"), F.sum("retained_users").alias("retained_total"))
    return totals.withColumn("retention_rate", ratio(F.col("retained_total"), F.col("cohort_size_total")))


def metric_anomalies(series: DataFrame, metrics: list[str], trailing_days: int = 30, min_points: int = 7,
                     threshold: float = 0.5) -> DataFrame:
    """Flags daily values far from their trailing median.

    ``series`` has ``event_date`` and one column per metric. Each metric is
    compared with the exact median of its non-null values over the previous
    ``trailing_days`` days; rows need ``min_points`` such values.
    """
    stacked = series.select(
        "event_date",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ])).alias("x"),
    ).select("x.metric", "event_date", "x.value").where(F.col("value").isNotNull())
    day = F.unix_date("event_date")
    trailing = Window.partitionBy("metric").orderBy(day).rangeBetween(-trailing_days, -1)
    framed = stacked.select(
        "metric",
        "event_date",
        "value",
        F.count("value").over(trailing).alias("n"),
        F.percentile(F.col("value"), F.lit(0.5)).over(trailing).alias("trailing_median"),
    )
    dev = F.try_divide(F.col("value") - F.col("trailing_median"), F.abs(F.col("trailing_median")))
    return framed.where(F.col("n") >= min_points).select(
        "metric",
        "event_date",
        "value",
        "trailing_median",
        dev.alias("deviation"),
        F.coalesce(F.abs(dev) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def retention_by(players_df: DataFrame, daily: DataFrame, dims: DataFrame, dim_cols: list[str],
                 max_offset: int = 30) -> DataFrame:
    """Exact-day retention cohorts split by player attributes.

    ``dims`` maps player ids to the columns in ``dim_cols``; players missing
    from it fall into the NULL group. The horizon is global, not per group, so
    group sizes add up to the unsplit cohorts.
    """
    tagged = players_df.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "first_seen_date").join(
        dims.select("user_pseudo_id", *dim_cols), "user_pseudo_id", "left"
    )
    sizes = tagged.groupBy(*dim_cols, F.col("first_seen_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    horizon = F.broadcast(activity_horizon(daily))
    grid = sizes.crossJoin(horizon).select(
        *dim_cols, "cohort_date", "cohort_size", "horizon",
        F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("day_offset"),
    ).where(F.date_add("cohort_date", F.col("day_offset")) <= F.col("horizon"))
    kept = retained_counts(tagged, daily, max_offset, dim_cols)
    keys = [*dim_cols, "cohort_date", "day_offset"]
    g = grid.select(*dim_cols, "cohort_date", F.col("day_offset").cast("int").alias("day_offset"), "cohort_size")
    cond = [g[k].eqNullSafe(kept[k]) for k in keys]
    joined = g.join(kept, cond, "left")
    retained = F.coalesce(kept["retained_users"], F.lit(0).cast("long"))
    return joined.select(
        *[g[k] for k in dim_cols], g["cohort_date"], g["day_offset"], g["cohort_size"],
        retained.alias("retained_users"),
        ratio(retained, g["cohort_size"]).alias("retention_rate"),
    )


def _after(prev: str, within_us: int | None):
    later = F.col("event_timestamp_us") > F.col(prev)
    if within_us is None:
        return later
    return later & (F.col("event_timestamp_us") <= F.col(prev) + F.lit(within_us))


def funnel(gameplay: DataFrame, purchases: DataFrame, steps: tuple[str, str] = ("session_start", "level_complete"),
           final_step: str = "iap_purchase", within_us: int | None = None) -> DataFrame:
    """Players reaching each ordered step, each strictly after the one before.

    With ``within_us`` a step only counts when it comes at most that many
    microseconds after the previous step.

    Step times are per-player minima, so each stage is an aggregation keyed by
    player (map-side combined) followed by a join on the player id. The joins
    salt players holding a large share of the rows (a test device), so no
    task receives all of one player's events.
    """
    first_name, second_name = steps
    known = gameplay.where(F.col("user_pseudo_id").isNotNull())
    t1 = known.where(F.col("event_name") == first_name).groupBy("user_pseudo_id").agg(
        F.min("event_timestamp_us").alias("t1"))
    second = known.where(F.col("event_name") == second_name).select("user_pseudo_id", "event_timestamp_us")
    t2 = (
        skew_safe_join(second, t1, "user_pseudo_id").where(_after("t1", within_us))
        .groupBy("user_pseudo_id").agg(F.min("event_timestamp_us").alias("t2"))
    )
    buys = purchases.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "event_timestamp_us")
    t3 = (
        skew_safe_join(buys, t2, "user_pseudo_id").where(_after("t2", within_us))
        .groupBy("user_pseudo_id").agg(F.min("event_timestamp_us").alias("t3"))
    )
    counts = [
        t1.agg(F.count(F.lit(1)).alias("users")).select(F.lit(1).alias("step_number"), F.lit(first_name).alias("step_name"), "users"),
        t2.agg(F.count(F.lit(1)).alias("users")).select(F.lit(2).alias("step_number"), F.lit(second_name).alias("step_name"), "users"),
        t3.agg(F.count(F.lit(1)).alias("users")).select(F.lit(3).alias("step_number"), F.lit(final_step).alias("step_name"), "users"),
    ]
    out = counts[0].unionByName(counts[1]).unionByName(counts[2])
    # Three rows.
    first = F.sum(F.when(F.col("step_number") == 1, F.col("users"))).over(Window.partitionBy())
    return out.select(F.col("step_number").cast("int").alias("step_number"), "step_name", "users",
                      ratio(F.col("users"), first).alias("share_of_first"))


def first_session_profile(players_df: DataFrame, daily: DataFrame, gameplay: DataFrame) -> DataFrame:
    """Day-0 play of players who came back on day 1 against those who did not.

    Gameplay is first reduced to per-(player, date) counts of level starts,
    completions and fails, so the later joins are keyed by player with at most
    one row per player-day.
    """
    horizon = F.broadcast(activity_horizon(daily))
    eligible = (
        players_df.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "first_seen_date")
        .crossJoin(horizon).where(F.date_add("first_seen_date", 1) <= F.col("horizon"))
        .drop("horizon")
    )
    returned = (
        daily.where(F.col("is_active_today")).select("user_pseudo_id", "event_date")
        .join(eligible, "user_pseudo_id")
        .where(F.col("event_date") == F.date_add("first_seen_date", 1))
        .select("user_pseudo_id", F.lit(True).alias("returned"))
    )
    name = F.col("event_name")
    per_day = gameplay.where(name.isin("level_start", "level_complete", "level_fail")).groupBy(
        "user_pseudo_id", "event_date"
    ).agg(
        F.count_if(name == "level_start").alias("starts"),
        F.count_if(name == "level_complete").alias("completes"),
        F.count_if(name == "level_fail").alias("fails"),
    )
    day0 = F.col("event_date") == F.col("first_seen_date")
    later = F.col("event_date") > F.col("first_seen_date")
    per_user = per_day.join(eligible, "user_pseudo_id").groupBy("user_pseudo_id").agg(
        F.sum(F.when(day0, F.col("completes"))).alias("d0_completes"),
        F.sum(F.when(day0, F.col("starts"))).alias("d0_starts"),
        F.sum(F.when(day0, F.col("fails"))).alias("d0_fails"),
        F.sum(F.when(later, F.col("starts"))).alias("later_starts"),
        F.sum(F.when(later, F.col("fails"))).alias("later_fails"),
    )
    grouped = eligible.join(returned, "user_pseudo_id", "left").join(per_user, "user_pseudo_id", "left").select(
        F.when(F.col("returned"), F.lit("returned_d1")).otherwise(F.lit("churned_d1")).alias("cohort_group"),
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ["d0_completes", "d0_starts", "d0_fails", "later_starts", "later_fails"]],
    )
    agg = grouped.groupBy("cohort_group").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("d0_completes").cast("long").alias("day0_level_completes"),
        F.sum("d0_starts").alias("s0"), F.sum("d0_fails").alias("f0"),
        F.sum("later_starts").alias("s1"), F.sum("later_fails").alias("f1"),
    )
    return agg.select(
        "cohort_group",
        "players",
        "day0_level_completes",
        ratio(F.col("day0_level_completes"), F.col("players")).alias("completes_per_player"),
        ratio(F.col("f0"), F.col("s0")).alias("day0_fail_start_ratio"),
        ratio(F.col("f1"), F.col("s1")).alias("later_fail_start_ratio"),
    )


def traffic_source_ltv(players_df: DataFrame, gameplay: DataFrame) -> DataFrame:
    """Players, payers and lifetime value per install traffic source.

    A player's source is the smallest non-null source name and medium pair on
    their gameplay rows; players without one form the NULL group.
    """
    sources = gameplay.groupBy("user_pseudo_id").agg(
        F.min(F.when(F.col("traffic_source_name").isNotNull(),
                     F.struct("traffic_source_name", "traffic_source_medium"))).alias("src"))
    tagged = players_df.where(F.col("user_pseudo_id").isNotNull()).join(sources, "user_pseudo_id", "left")
    agg = tagged.groupBy(F.col("src.traffic_source_name").alias("traffic_source_name"),
                         F.col("src.traffic_source_medium").alias("traffic_source_medium")).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("is_payer")).alias("payers"),
        money_sum("ltv_usd").alias("total_ltv_usd"),
    )
    return agg.select("traffic_source_name", "traffic_source_medium", "players", "payers",
                      ratio(F.col("payers"), F.col("players")).alias("conversion_rate"), "total_ltv_usd",
                      ratio(F.col("total_ltv_usd"), F.col("players")).alias("avg_ltv_usd"))


CONVERSION_LATENCY_DAYS = [0, 1, 7, 30]


def payer_conversion_latency(players_df: DataFrame, daily: DataFrame, days: list[int] | None = None) -> DataFrame:
    """Per first-seen cohort: players, payers, and payers whose first purchase came within N days.

    A cohort reports ``within_N`` only when day N is observed (cohort date + N
    on or before the activity horizon); otherwise it is NULL.
    """
    ns = sorted(days or CONVERSION_LATENCY_DAYS)
    lag = F.datediff("first_purchase_date", "first_seen_date")
    horizon = F.broadcast(activity_horizon(daily))
    agg = players_df.where(F.col("user_pseudo_id").isNotNull()).groupBy(
        F.col("first_seen_date").alias("cohort_date")
    ).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("is_payer")).alias("payers"),
        *[F.count_if(F.col("is_payer") & (lag <= n)).alias(f"_w{n}") for n in ns],
    ).crossJoin(horizon)
    return agg.select(
        "cohort_date", "players", "payers",
        *[F.when(F.date_add("cohort_date", n) <= F.col("horizon"), F.col(f"_w{n}")).alias(f"payers_within_{n}d")
          for n in ns],
    )


def session_length_daily(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: player-day sessions, their mean length and approximate median and 90th percentile.

    Quantiles use a bounded mergeable sketch per date (rank error at most
    sessions / ``accuracy``), so a date with very many sessions does not
    gather them in one task.
    """
    secs = (F.col("end_us") - F.col("start_us")).cast("double") / F.lit(1_000_000.0)
    agg = sessions.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(secs).alias("mean_seconds"),
        F.percentile_approx(secs, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("event_date", "sessions", "mean_seconds", F.col("_q")[0].alias("p50_seconds"),
                      F.col("_q")[1].alias("p90_seconds"))
