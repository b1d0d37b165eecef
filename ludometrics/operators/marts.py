"""The three marts: daily revenue fact, player dimension, retention cohorts.

Money columns stay ``DECIMAL(28, 9)`` inside the marts (see
``ludometrics.functions.columns``); ``report`` turns them into doubles.

Plan shape, chosen for very large logs:

* ``revenue_daily`` unions the three staged sources into one narrow row shape
  and aggregates it by (date, player, country), then by (date, player), with
  map-side partial aggregation that also absorbs hot keys such as a test device that
  logs a tenth of all rows.
* ``players`` aggregates the daily fact (one row per player-day) together with
  the purchase rows' segment labels in one more shuffle on the player id,
  instead of two aggregations and a join.
* Picking one country (or label) per group is a string ``min``, which Spark
  cannot hash-aggregate. Raw rows are first grouped by the string as
  well, which leaves a few rows per group to pick from; over the daily fact the pick
  runs after a per-(player, country) reduction, on a few rows per player.
* ``cohort_grid`` works on cohorts (one row per first-seen date), never on
  players, and joins the one-row horizon by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ludometrics.functions import MONEY, money, money_sum, ratio


def _zero():
    """Money zero."""
    return F.lit(0).cast(MONEY)


def report(df: DataFrame) -> DataFrame:
    """Cast decimal money columns to double for output."""
    cols = [
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(cols)


def exact(df: DataFrame) -> DataFrame:
    """Stored money columns (doubles named ``*_usd``) as exact decimals again."""
    return df.select([money(c).alias(c) if c.endswith("_usd") else F.col(c) for c in df.columns])


def _day_country(country: Column) -> Column:
    """One country out of a group's values: a non-empty one when there is one.

    Any of the group's non-null values is acceptable; the smallest non-empty
    name is taken so that results are deterministic, and the empty string only
    when it is the only value.
    """
    return F.coalesce(F.min(F.nullif(country, F.lit(""))), F.min(country))


def daily_activity(gameplay: DataFrame) -> DataFrame:
    """Per (date, player) of staged gameplay: event count and the day's country."""
    by_country = gameplay.groupBy("event_date", "user_pseudo_id", "country").agg(F.count(F.lit(1)).alias("n"))
    return by_country.groupBy("event_date", "user_pseudo_id").agg(
        F.sum("n").alias("gameplay_event_count"), _day_country(F.col("country")).alias("country"))


def daily_ads(ads: DataFrame) -> DataFrame:
    """Per (date, player) of the ad log: requests, impressions, ad revenue."""
    name = F.col("event_name")
    return ads.groupBy("event_date", "user_pseudo_id").agg(
        F.count_if(name == "ad_request").alias("ad_request_count"),
        F.count_if(name == "ad_impression").alias("ad_impression_count"),
        F.coalesce(money_sum(F.when(name == "ad_revenue", F.col("revenue_usd"))), _zero()).alias("ad_revenue_usd"),
    )


def daily_purchases(purchases: DataFrame) -> DataFrame:
    """Per (date, player) of the purchase log: purchase count and amount paid."""
    return purchases.groupBy("event_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("iap_purchase_count"),
        F.coalesce(money_sum("price_usd"), _zero()).alias("iap_revenue_usd"),
    )


def _measure_rows(gameplay: DataFrame, ads: DataFrame, purchases: DataFrame) -> DataFrame:
    """The three sources in one narrow shape, one row per source row; only gameplay carries a country."""
    zero = F.lit(0).cast("long")
    no_money = F.lit(None).cast(MONEY)
    name = F.col("event_name")
    g = gameplay.select(
        "event_date",
        "user_pseudo_id",
        "country",
        F.lit(1).cast("long").alias("gp"),
        zero.alias("req"),
        zero.alias("imp"),
        no_money.alias("ad_rev"),
        zero.alias("iap_n"),
        no_money.alias("iap_rev"),
    )
    a = ads.select(
        "event_date",
        "user_pseudo_id",
        F.lit(None).cast("string").alias("country"),
        zero.alias("gp"),
        (name == "ad_request").cast("long").alias("req"),
        (name == "ad_impression").cast("long").alias("imp"),
        F.when(name == "ad_revenue", money("revenue_usd")).alias("ad_rev"),
        zero.alias("iap_n"),
        no_money.alias("iap_rev"),
    )
    p = purchases.select(
        "event_date",
        "user_pseudo_id",
        F.lit(None).cast("string").alias("country"),
        zero.alias("gp"),
        zero.alias("req"),
        zero.alias("imp"),
        no_money.alias("ad_rev"),
        F.lit(1).cast("long").alias("iap_n"),
        money("price_usd").alias("iap_rev"),
    )
    return g.unionByName(a).unionByName(p)


def revenue_daily(gameplay: DataFrame, ads: DataFrame, purchases: DataFrame) -> DataFrame:
    """Daily revenue fact: one row per (date, player) seen in any source.

    Inputs are staged logs. A NULL player (possible in the ad and purchase
    logs) gives one row per date with every measure 0, both flags false and
    country 'unknown', as a left join onto known players would.
    """
    rows = _measure_rows(gameplay, ads, purchases)
    if not rows.isStreaming:  # a stream aggregates once
        counts = [F.sum(c).alias(c) for c in ("gp", "req", "imp", "iap_n")]
        rows = rows.groupBy("event_date", "user_pseudo_id", "country").agg(
            *counts, money_sum("ad_rev").alias("ad_rev"), money_sum("iap_rev").alias("iap_rev"))
    agg = rows.groupBy("event_date", "user_pseudo_id").agg(
        _day_country(F.col("country")).alias("country"),
        F.sum("gp").alias("gameplay_event_count"),
        F.sum("req").alias("ad_request_count"),
        F.sum("imp").alias("ad_impression_count"),
        F.coalesce(money_sum("ad_rev"), _zero()).alias("ad_revenue_usd"),
        F.sum("iap_n").alias("iap_purchase_count"),
        F.coalesce(money_sum("iap_rev"), _zero()).alias("iap_revenue_usd"),
    )
    known = F.col("user_pseudo_id").isNotNull()

    def measure(c: str, zero: Column) -> Column:
        return F.when(known, F.col(c)).otherwise(zero).alias(c)

    lzero = F.lit(0).cast("long")
    out = agg.select(
        "event_date",
        "user_pseudo_id",
        F.when(known, F.coalesce(F.col("country"), F.lit("unknown"))).otherwise(F.lit("unknown")).alias("country"),
        measure("gameplay_event_count", lzero),
        measure("ad_request_count", lzero),
        measure("ad_impression_count", lzero),
        measure("ad_revenue_usd", _zero()),
        measure("iap_purchase_count", lzero),
        measure("iap_revenue_usd", _zero()),
    )
    return out.select(
        "*",
        (F.col("ad_revenue_usd") + F.col("iap_revenue_usd")).cast(MONEY).alias("total_revenue_usd"),
        (F.col("gameplay_event_count") > 0).alias("is_active_today"),
        (F.col("iap_purchase_count") > 0).alias("is_paying_today"),
    ).select(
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
    )


def payer_segment_lookup(purchases: DataFrame) -> DataFrame:
    """One segment label per purchasing player (NULL player included).

    A player whose rows carry several labels gets the greatest one, so the
    choice does not depend on row order.
    """
    labels = purchases.select("user_pseudo_id", "payer_segment").distinct()
    return labels.groupBy("user_pseudo_id").agg(F.max("payer_segment").alias("payer_segment"))


def _player_country(country: Column) -> Column:
    """A player's country from the daily fact: a real name when there is one."""
    real = F.when(~country.isin("unknown", ""), country)
    return F.coalesce(F.min(real), F.min(F.nullif(country, F.lit(""))), F.min(country))


def players(daily: DataFrame, purchases: DataFrame) -> DataFrame:
    """Player dimension from the daily fact and the staged purchase log.

    The purchase rows contribute only their segment labels, first reduced to
    distinct (player, label) pairs. Both inputs are shuffled once by player;
    inside each partition rows are aggregated per (player, country, label),
    which leaves a handful of rows per player, and then per player, where the
    country and label choices (string aggregates) only see those few rows.
    """
    nul = F.lit(None)
    fact = daily.select(
        "user_pseudo_id",
        "country",
        nul.cast("string").alias("label"),
        "event_date",
        "is_active_today",
        "is_paying_today",
        "ad_revenue_usd",
        "iap_revenue_usd",
        "total_revenue_usd",
        "iap_purchase_count",
    )
    label_pairs = purchases.groupBy("user_pseudo_id", F.col("payer_segment").alias("label")).agg(
        F.count(F.lit(1)).alias("_n"))
    labels = label_pairs.select(
        "user_pseudo_id",
        nul.cast("string").alias("country"),
        "label",
        nul.cast("date").alias("event_date"),
        nul.cast("boolean").alias("is_active_today"),
        nul.cast("boolean").alias("is_paying_today"),
        nul.cast(MONEY).alias("ad_revenue_usd"),
        nul.cast(MONEY).alias("iap_revenue_usd"),
        nul.cast(MONEY).alias("total_revenue_usd"),
        nul.cast("long").alias("iap_purchase_count"),
    )
    by_player = fact.unionByName(labels).repartition("user_pseudo_id")
    partial = by_player.groupBy("user_pseudo_id", "country", "label").agg(
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        F.count_if(F.col("is_active_today")).alias("days_active"),
        money_sum("ad_revenue_usd").alias("ad"),
        money_sum("iap_revenue_usd").alias("iap"),
        money_sum("total_revenue_usd").alias("total"),
        F.sum("iap_purchase_count").alias("purchases"),
        F.min(F.when(F.col("is_paying_today"), F.col("event_date"))).alias("first_purchase_date"),
        F.count(F.col("event_date")).alias("fact_rows"),
    )
    agg = partial.groupBy("user_pseudo_id").agg(
        _player_country(F.col("country")).alias("country"),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.sum("days_active").cast("long").alias("days_active"),
        F.coalesce(money_sum("ad"), _zero()).alias("total_ad_revenue_usd"),
        F.coalesce(money_sum("iap"), _zero()).alias("total_iap_revenue_usd"),
        F.coalesce(money_sum("total"), _zero()).alias("ltv_usd"),
        F.coalesce(F.sum("purchases"), F.lit(0).cast("long")).alias("total_iap_purchases"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("label").alias("label"),
        F.sum("fact_rows").alias("_fact_rows"),
    )
    segment = F.when(F.col("user_pseudo_id").isNull(), F.lit("non_payer")).otherwise(
        F.coalesce(F.col("label"), F.lit("non_payer"))
    )
    return agg.where(F.col("_fact_rows") > 0).select(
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
        F.col("first_purchase_date").isNotNull().alias("is_payer"),
        segment.alias("payer_segment"),
    )


def activity_horizon(daily: DataFrame) -> DataFrame:
    """One row: ``horizon``, the latest date with gameplay activity."""
    return daily.where(F.col("is_active_today")).agg(F.max("event_date").alias("horizon"))


def cohort_grid(players_df: DataFrame, daily: DataFrame, max_offset: int = 30) -> DataFrame:
    """Every observable (cohort date, day offset) with its cohort size.

    Right-censored at the horizon: cells later than the last active date are
    absent. Expands cohorts (one row per first-seen date), not players.
    """
    sizes = (
        players_df.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(F.col("first_seen_date").alias("cohort_date"))
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    horizon = F.broadcast(activity_horizon(daily))
    cells = sizes.crossJoin(horizon).select(
        "cohort_date",
        F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("day_offset"),
        "cohort_size",
        "horizon",
    )
    return cells.where(F.date_add("cohort_date", F.col("day_offset")) <= F.col("horizon")).select(
        "cohort_date", F.col("day_offset").cast("int").alias("day_offset"), "cohort_size"
    )


def retained_counts(players_df: DataFrame, daily: DataFrame, max_offset: int = 30,
                    dims: list[str] | None = None) -> DataFrame:
    """Players active on cohort date + N, per (cohort, N) and optional dims.

    ``players_df`` may carry extra dimension columns named in ``dims``. The
    daily fact has one row per player-day, so a count of joined rows counts
    each player once per cell.
    """
    dims = dims or []
    firsts = players_df.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.col("first_seen_date").alias("cohort_date"), *dims
    )
    active = daily.where(F.col("is_active_today") & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_date"
    )
    joined = active.join(firsts, "user_pseudo_id").select(
        *dims, "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
    )
    return (
        joined.where(F.col("day_offset").between(0, max_offset))
        .groupBy(*dims, "cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("retained_users"))
        .select(*dims, "cohort_date", F.col("day_offset").cast("int").alias("day_offset"), "retained_users")
    )


def retention_cohorts(players_df: DataFrame, daily: DataFrame, max_offset: int = 30) -> DataFrame:
    """Exact-day retention per cohort and offset; censored cells absent, empty cells 0."""
    grid = cohort_grid(players_df, daily, max_offset)
    kept = retained_counts(players_df, daily, max_offset)
    out = grid.join(kept, ["cohort_date", "day_offset"], "left")
    retained = F.coalesce(F.col("retained_users"), F.lit(0).cast("long"))
    return out.select(
        "cohort_date",
        "day_offset",
        "cohort_size",
        retained.alias("retained_users"),
        ratio(retained, F.col("cohort_size")).alias("retention_rate"),
    )
