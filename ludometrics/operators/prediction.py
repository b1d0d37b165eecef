"""Which new players will buy soon, judged by their first days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a player's first days say, each a column of ``first_days``.
SIGNALS = ["active_days", "last_active_day", "events", "impressions", "purchases", "spent"]


def first_days(players: DataFrame, daily: DataFrame, days: int, ahead: int, known_until: dt.date) -> DataFrame:
    """Each player's signals of days 0 to ``days - 1``, and whether they bought in the ``ahead`` days after.

    ``bought`` is NULL while those days are not over on ``known_until``. Counts and
    amounts enter as logarithms, so that a few heavy players do not set the scale.
    """
    known = players.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "first_seen_date")
    n = F.datediff("event_date", "first_seen_date")
    rows = daily.join(known, "user_pseudo_id").where(n < days + ahead)
    early = n < days
    total = lambda c: F.log1p(F.greatest(F.coalesce(F.sum(F.when(early, F.col(c))), F.lit(0)).cast("double"), F.lit(0.0)))
    over = F.date_add("first_seen_date", days + ahead - 1) <= F.lit(known_until)
    return rows.groupBy("user_pseudo_id", "first_seen_date").agg(
        F.count_if(early & F.col("is_active_today")).cast("double").alias("active_days"),
        F.coalesce(F.max(F.when(early & F.col("is_active_today"), n)), F.lit(0)).cast("double").alias("last_active_day"),
        total("gameplay_event_count").alias("events"), total("ad_impression_count").alias("impressions"),
        total("iap_purchase_count").alias("purchases"), total("iap_revenue_usd").alias("spent"),
        F.coalesce(F.bool_or(~early & F.col("is_paying_today")), F.lit(False)).alias("later"),
    ).withColumn("bought", F.when(over, F.col("later"))).drop("later")


def buying_chances(seen: DataFrame, learn_until: dt.date, score_from: dt.date, score_to: dt.date) -> DataFrame:
    """``user_pseudo_id, first_seen_date, score, bought`` of players first seen from ``score_from`` to ``score_to``.

    ``seen`` comes from ``first_days`` and is read several times. A logistic regression
    learns from players first seen by ``learn_until`` whose outcome is known; their
    average score equals their share of buyers. Without anyone to learn from all scores are 0.
    """
    if learn_until >= score_from:
        raise ValueError("players that are scored must come after those that the model learns from")
    rows = VectorAssembler(inputCols=SIGNALS, outputCol="features").transform(seen)
    past = rows.where((F.col("first_seen_date") <= F.lit(learn_until)) & F.col("bought").isNotNull())
    new = rows.where(F.col("first_seen_date").between(score_from, score_to))
    if past.isEmpty():
        scored = new.withColumn("score", F.lit(0.0))
    else:
        model = LogisticRegression(labelCol="label", regParam=0.001).fit(past.select("features", F.col("bought").cast("double").alias("label")))
        scored = model.transform(new).withColumn("score", F.round(vector_to_array("probability")[1], 12))  # later digits depend on the order of rows
    return scored.select("user_pseudo_id", "first_seen_date", "score", "bought")
