"""Spender segments from actual purchase spend.

Whales spend at or above the 90th percentile of payer spend, dolphins at or
above the 60th, minnows below. Ties share a label, so more than 10% of
payers can be whales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludometrics.operators.ranking import exact_percentiles

WHALE_Q = 0.9
DOLPHIN_Q = 0.6


def _payer_spend(players_df: DataFrame) -> DataFrame:
    return players_df.where(F.col("is_payer") & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.col("total_iap_revenue_usd").alias("spend")
    )


def _label(spend: DataFrame, cutoffs: DataFrame) -> DataFrame:
    # ``cutoffs`` is a single row, so broadcasting it is always safe.
    s = F.col("spend").cast("double")
    label = (
        F.when(s >= F.col("whale_cut"), "whale").when(s >= F.col("dolphin_cut"), "dolphin").otherwise("minnow")
    )
    return spend.crossJoin(F.broadcast(cutoffs)).select(
        "user_pseudo_id", F.col("spend").alias("spend_usd"), label.alias("payer_segment")
    )


def spend_cutoffs(players_df: DataFrame, whale_q: float = WHALE_Q, dolphin_q: float = DOLPHIN_Q) -> DataFrame:
    """One row: exact interpolated whale and dolphin spend cutoffs."""
    return exact_percentiles(_payer_spend(players_df), "spend", {"whale_cut": whale_q, "dolphin_cut": dolphin_q})


def assign_payer_segments(players_df: DataFrame, whale_q: float = WHALE_Q, dolphin_q: float = DOLPHIN_Q) -> DataFrame:
    """Label every payer by spend against exact percentile cutoffs."""
    return _label(_payer_spend(players_df), spend_cutoffs(players_df, whale_q, dolphin_q))


def assign_payer_segments_approx(players_df: DataFrame, whale_q: float = WHALE_Q, dolphin_q: float = DOLPHIN_Q) -> DataFrame:
    """Labels within a small rank tolerance of the exact cutoffs.

    The exact percentiles are distributed already, and a sketch, which can only
    return values that occur, misses the tolerance on few payers; so the exact
    cutoffs serve here for any number of payers.
    """
    return assign_payer_segments(players_df, whale_q, dolphin_q)


def with_spend_segments(players_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Player rows whose segment comes from ``labels``; 'non_payer' otherwise."""
    lab = labels.select("user_pseudo_id", F.col("payer_segment").alias("spend_segment"))
    return players_df.join(lab, "user_pseudo_id", "left").select(
        "user_pseudo_id",
        "first_seen_date",
        "ltv_usd",
        "total_iap_revenue_usd",
        "is_payer",
        F.coalesce(F.col("spend_segment"), F.lit("non_payer")).alias("payer_segment"),
    )
