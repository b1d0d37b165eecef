"""Each corpus operator applied to the whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.llm import bpe, collocations, decontamination, near_duplicates, ngrams, packing, partitions, quality, repeats, runs, secrets, toxicity, vectors
from ludometrics.llm.common import read_table


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_search(spark: SparkSession, root: str) -> DataFrame:
    """Every fiftieth vector against all others: the five largest inner products of scaled integer components."""
    return vectors.exact_top_k(read_table(spark, root, "embeddings"), "embedding", F.col("vec_id") % 50 == 0, k=5)


def approximate_search(spark: SparkSession, root: str) -> DataFrame:
    """Every twentieth vector against all others: twenty near ones."""
    return partitions.approximate_top_k(read_table(spark, root, "embeddings"), "embedding", F.col("vec_id") % 20 == 0, k=20)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document. A source stands for an owner, and its documents of one language for a repository."""
    docs = read_table(spark, root, "documents").withColumn("repository", F.concat_ws("/", "source", "lang"))
    found = secrets.find_secrets(docs, "repository", "source")
    counts = [F.size(F.filter("base", secrets.of_kind(k))).cast("long").alias(f"n_{name}") for k, name in enumerate(secrets.BASE)]
    return found.select("doc_id", *counts, F.sha2(secrets.written(F.col("base")), 256).alias("base_sha256"), secrets.written(F.col("spans")).alias("spans"), "n_live", "n_copied")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens at most."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer(), capacity=2048)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return bpe.encode_documents(read_table(spark, root, "documents"), tokenizer())


def remainder(column: str, n: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_quality(docs, read_table(spark, root, "labels"), remainder("doc_id", 5) != 0)
    return judged(quality.quality_scores(docs.withColumn("doc_id", F.col("doc_id").cast("long")), model, ["doc_id"]), 0.3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"), remainder("doc_id", 5) != 0)
    return judged(toxicity.score_toxicity(docs, model), 0.5)


def judged(scores: DataFrame, least: float) -> DataFrame:
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= least).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), size=4, percent=80)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps once strings of 100 bytes that occur earlier are gone."""
    kept = repeats.without_repeats(read_table(spark, root, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a bigram model of six sevenths of them."""
    apart = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    return ngrams.score_texts(read_table(spark, root, "documents"), ~apart).withColumn("held_out", apart)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which words of every document stand in ten-word windows of benchmark items, and of which items."""
    found = decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), size=10)
    items = F.sha2(F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, root, "documents"), longest=5, least=100, inside=100, top=2000)


def run_digests(docs: DataFrame) -> DataFrame:
    """The run of each text that repeats its period most often, and digests of all runs and of the text without them."""
    stronger = "(best IS NULL OR r.length * best.period > best.length * r.period)"
    best = F.expr(f"aggregate(runs, CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>), (best, r) -> IF({stronger}, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    found = runs.periodic_runs(docs).withColumn("best", best)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
