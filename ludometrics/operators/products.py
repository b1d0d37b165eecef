"""Purchase reports by product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludometrics.functions import money_sum, ratio
from ludometrics.operators.lookups import with_catalog_product


def product_sales(purchases: DataFrame, players_df: DataFrame) -> DataFrame:
    """Per product: distinct buyers and their share of players, purchases, revenue."""
    rows = purchases.where(F.col("product_id").isNotNull())
    # Distinct buyers: one row per (product, buyer) first, then a plain count.
    buyers = rows.where(F.col("user_pseudo_id").isNotNull()).groupBy("product_id", "user_pseudo_id").agg(
        F.lit(1).alias("_one")
    ).groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    totals = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"), money_sum("price_usd").alias("revenue_usd")
    )
    base = players_df.where(F.col("user_pseudo_id").isNotNull()).agg(F.count(F.lit(1)).alias("_players"))
    out = totals.join(buyers, "product_id", "left").crossJoin(F.broadcast(base))
    nb = F.coalesce(F.col("buyers"), F.lit(0).cast("long"))
    return out.select(
        "product_id",
        nb.alias("buyers"),
        "purchases",
        "revenue_usd",
        ratio(nb, F.col("_players")).alias("buyer_share"),
        ratio(F.col("revenue_usd"), nb).alias("revenue_per_buyer_usd"),
        ratio(F.col("revenue_usd"), F.col("purchases")).alias("revenue_per_purchase_usd"),
    )


def purchases_with_product(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each purchase with the price list's product for its price and a match flag."""
    tagged = with_catalog_product(purchases, products)
    return tagged.select(
        "event_timestamp_us",
        "user_pseudo_id",
        "price_usd",
        "product_id",
        "catalog_product_id",
        "catalog_category",
        F.coalesce(F.col("product_id") == F.col("catalog_product_id"), F.lit(False)).alias("product_matches"),
    )
