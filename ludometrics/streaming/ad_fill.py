"""Ad delivery watched as events arrive.

Requests and impressions are counted per hour of their own time and ad unit. The
counts stay in the state store and its checkpoint, so late rows correct earlier hours
and a restart goes on where the last run stopped. There is a row per hour and unit,
however many events arrive, so every micro-batch publishes the whole table anew; a
batch that is repeated after a stop publishes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.functions import ratio
from ludometrics.schemas import AD_EVENTS
from ludometrics.sources.releases import Releases
from ludometrics.streaming.revenue_daily import stream_source

TABLE = "ad_fill_hours"
#: Files that a published table is written to.
FILES = 4
SCHEMA = "hour_start timestamp, ad_unit string, requests long, impressions long, fill_rate double, missing_impressions double"


def hourly_delivery(ads: DataFrame) -> DataFrame:
    """Requests and impressions per UTC hour and ad unit."""
    at = F.col("event_timestamp_us")
    kinds = {"requests": "ad_request", "impressions": "ad_impression"}
    hour = F.timestamp_micros(at - F.pmod(at, F.lit(3_600_000_000))).alias("hour_start")
    return ads.where(F.col("event_name").isin(*kinds.values())).groupBy(hour, "ad_unit").agg(
        *[F.count_if(F.col("event_name") == name).alias(column) for column, name in kinds.items()])


def against_plan(hours: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Each hour's fill rate, and how many impressions it lacks to the planned one (NULL for units without a plan)."""
    plan = rate_card.select("ad_unit", F.col("fill_rate").alias("planned"))
    return hours.join(F.broadcast(plan), "ad_unit", "left").select(
        "hour_start", "ad_unit", "requests", "impressions", ratio(F.col("impressions"), F.col("requests")).alias("fill_rate"),
        (F.col("requests") * F.col("planned") - F.col("impressions")).alias("missing_impressions"))


def run_ad_fill_monitor(spark: SparkSession, ads_path: str, rate_card: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the watch, or resume it from ``checkpoint``; its table is published under ``out``.

    With ``available_now`` it stops once it has read all that has arrived; otherwise it goes on, and the handle is returned.
    """
    releases = Releases(spark, out)
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    ads = spark.readStream.schema(AD_EVENTS).options(**options).parquet(stream_source(spark, ads_path))

    def publish(hours: DataFrame, batch_id: int) -> None:
        folder = releases.new()
        # A shuffle, so that each part of the state keeps a task of its own however few files there are.
        against_plan(hours, rate_card).repartition(FILES, "hour_start").write.parquet(f"{folder}/{TABLE}")
        releases.publish(folder)

    writer = hourly_delivery(ads).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_ad_fill(spark: SparkSession, out: str) -> DataFrame:
    """The hours as last published; none before the first batch."""
    folder = Releases(spark, out).live()
    return spark.read.schema(SCHEMA).parquet(f"{folder}/{TABLE}") if folder else spark.createDataFrame([], SCHEMA)
