"""Revenue logs put right and explained: lost and repeated records, ads shown but not
paid for, and which buyers moved the purchase revenue of a week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludometrics.functions import money, money_sum, session_id

# Why a row of a revenue log cannot be counted.
NO_PLAYER, NOT_GENERATED = "no player", "provenance flag is false"


def ad_revenue_reconciliation(ads: DataFrame) -> DataFrame:
    """Impressions without a revenue record and revenue without an impression, per date and ad network.

    Repeats of a record count once. An impression and its revenue share date, session,
    ad unit, network and price, so the two are counted per such group and never joined.
    """
    pair = ["event_date", "ga_session_id", "ad_unit", "ad_network", "ecpm_usd"]
    records = ads.where(F.col("event_name").isin("ad_impression", "ad_revenue")).select("event_name", "event_timestamp_us", *pair).distinct()
    groups = records.groupBy(*pair).agg(*[F.count_if(F.col("event_name") == f"ad_{name}").alias(name) for name in ("impression", "revenue")])
    more = lambda a, b: F.greatest(F.col(a) - F.col(b), F.lit(0).cast("long"))
    unpaid = more("impression", "revenue")
    per_thousand = F.coalesce(money_sum(money(F.coalesce("ecpm_usd", F.lit(0.0))) * unpaid.cast("decimal(9,0)")), F.lit(0))
    return groups.groupBy(F.col("event_date").cast("date").alias("event_date"), "ad_network").agg(
        F.sum("impression").alias("impressions"), F.sum("revenue").alias("revenue_records"), F.sum(unpaid).alias("unpaid_impressions"),
        F.sum(more("revenue", "impression")).alias("unexplained_records"), (per_thousand.cast("double") / 1000).alias("unpaid_usd"))


def purchase_revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Each week's purchase revenue per payer segment, and the change on the week before by what buyers did.

    Revenue is the week before's, plus new and returned buyers, plus the change of those
    who stayed, less what buyers who left had brought. A player's segment is the greatest
    label on any of their purchases. Weeks start on Monday; those without purchases have a row of zeros.
    """
    known = purchases.where(F.col("user_pseudo_id").isNotNull())
    week = F.trunc("event_date", "week")
    # Labels are text: grouping by them first leaves few rows to pick from.
    labelled = known.groupBy("user_pseudo_id", week.alias("week"), "payer_segment").agg(money_sum(F.coalesce("price_usd", F.lit(0.0))).alias("usd"))
    weeks = labelled.groupBy("user_pseudo_id", "week").agg(money_sum("usd").alias("usd"), F.max("payer_segment").alias("label"))
    player = Window.partitionBy("user_pseudo_id")
    series = player.orderBy("week")
    weeks = weeks.select("week", "usd", F.coalesce(F.max("label").over(player), F.lit("unlabelled")).alias("payer_segment"),
                         F.lag("week").over(series).alias("earlier"), F.lag("usd").over(series).alias("before"), F.lead("week").over(series).alias("later"))
    stayed = F.col("earlier") == F.date_sub("week", 7)
    left = ~F.coalesce(F.col("later") == F.date_add("week", 7), F.lit(False))
    amount = lambda condition, value="usd": F.when(condition, F.col(value)).otherwise(0)
    here: dict[str, Column] = {
        "buyers": F.lit(1), "revenue_usd": F.col("usd"), "new_usd": amount(F.col("earlier").isNull()), "returned_usd": amount(~stayed),
        "kept_change_usd": F.when(stayed, F.col("usd") - F.col("before")).otherwise(0), "lost_buyers": F.lit(0), "lost_usd": F.lit(0)}
    after = {"lost_buyers": left.cast("int"), "lost_usd": amount(left)}
    cell = lambda start, values: F.struct(start.alias("week_start"), *[
        values.get(c, F.lit(0)).cast("decimal(28,9)" if c.endswith("_usd") else "long").alias(c) for c in here])
    moves = weeks.select("payer_segment", F.inline(F.array(cell(F.col("week"), here), cell(F.date_add("week", 7), after))))
    sums = moves.groupBy("payer_segment", "week_start").agg(*[(money_sum(c) if c.endswith("_usd") else F.sum(c)).alias(c) for c in here])
    # One row per segment with its weeks, looked up by date: weeks without purchases appear, the one after the last does not.
    found = sums.groupBy("payer_segment").agg(F.map_from_entries(F.collect_list(F.struct("week_start", F.struct(*here).alias("sums")))).alias("weeks"))
    ends = known.agg(F.min(week).alias("first"), F.max(week).alias("last"))
    rows = found.crossJoin(F.broadcast(ends)).select("payer_segment", "weeks", F.explode(F.expr("sequence(first, last, INTERVAL 7 DAYS)")).alias("week_start"))
    value = lambda c: F.coalesce(F.col("weeks")[F.col("week_start")][c], F.lit(0))
    return rows.select("week_start", "payer_segment", *[
        (F.round(value(c), 2) if c == "kept_change_usd" else value(c)).cast("double" if c.endswith("_usd") else "long").alias(c) for c in here])


def players_of_sessions(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """The player behind each ``event_date, ga_session_id`` of ``sessions``, where one of ``players`` has that id.

    Session ids cannot be turned back, so every player's id is derived for each date in ``sessions``.
    """
    dates = sessions.select("event_date").distinct().agg(F.collect_list("event_date").alias("dates"))  # one entry a date
    derived = players.crossJoin(F.broadcast(dates)).select("user_pseudo_id", F.explode("dates").alias("event_date"))
    derived = derived.select("event_date", session_id("user_pseudo_id", F.col("event_date")).alias("ga_session_id"), "user_pseudo_id")
    return derived.join(sessions.distinct(), ["event_date", "ga_session_id"]).groupBy("event_date", "ga_session_id").agg(F.min("user_pseudo_id").alias("player"))


def with_players(lost: DataFrame, found: DataFrame) -> DataFrame:
    """Rows that have no player, each with the one that its session belongs to, if any; columns as before."""
    rows = lost.join(found, ["event_date", "ga_session_id"], "left").withColumn("user_pseudo_id", F.col("player"))
    return rows.select(*lost.columns)


def unusable(rows: DataFrame) -> Column:
    """Why a row is set aside; NULL for rows that count."""
    return F.when(rows["user_pseudo_id"].isNull(), NO_PLAYER).when(~rows["is_synthetic"], NOT_GENERATED)
