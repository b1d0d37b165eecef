"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the raw tables (for the labels). All but the last return
the columns of ``documents``. Every stage's result is written as Parquet in the
session's checkpoint folder and read again, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.llm import near_duplicates, packing, quality, queries, repeats, secrets
from ludometrics.llm.common import read_table, saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    usable = queries.remainder("doc_id", 5) != 0
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), usable)
    return quality.quality_scores(docs, model, COLUMNS, least=0.3).drop("score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates. Of rows that repeat an id and its text, one stays."""
    rest = [c for c in COLUMNS if c not in ("doc_id", "text")]
    once = docs.groupBy("doc_id", "text").agg(F.min(F.struct(*rest)).alias("rest"))
    copies = near_duplicates.near_duplicates(docs, size=5, percent=80).where("NOT kept").select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("its_hash"))
    return once.select("doc_id", "text", "rest.*").select(*COLUMNS).join(copies, same, "left_anti")


def fresh_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that occur earlier. A character that a cut splits goes."""
    kept = repeats.without_repeats(docs, length=100, carried=COLUMNS)
    whole = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(whole), whole).otherwise(F.regexp_replace(F.make_valid_utf8(whole), "\uFFFD", ""))
    return kept.select("row.doc_id", text.alias("text"), "row.lang", "row.source", F.length(text).cast("long").alias("n_chars"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of every credential found."""
    named = docs.withColumn("repository", F.concat_ws("/", "source", "lang"))
    found = secrets.find_secrets(named, "repository", "source").where(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("its_doc"), F.col("text_hash").alias("its_hash"), "spans").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("its_doc")) & (F.xxhash64("text") == F.col("its_hash"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(secrets.redacted(F.col("text"), F.col("spans")))
    return docs.join(found, same, "left").select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer(), capacity=2048)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated text", fresh_text),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the whole ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
