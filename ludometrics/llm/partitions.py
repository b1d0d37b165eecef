"""Approximate nearest vectors over learned partitions.

A sample's neighbour graph is cut into parts of equal size with few edges
between them, and a small classifier learns which part a vector falls in. Every
row is stored under its most probable part; a query is searched in its several
most probable ones, with exact scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludometrics.llm.vectors import QUERY_BLOCK, ROW_BLOCK, search_blocks, usable

#: Vectors that the partitions are learned from, at most; neighbours of each in the graph.
SAMPLE, NEIGHBOURS = 8192, 20


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """For each row the positions of the ``k`` others with the largest inner product."""
    found = []
    for at in range(0, len(rows), 512):
        scores = rows[at : at + 512] @ rows.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 20, seed: int = 1) -> np.ndarray:
    """Move rows to the part that most of their neighbours are in, while every part keeps an equal share."""
    n, rng = len(graph), np.random.default_rng(seed)
    part = rng.permutation(n) % parts
    room = -(-n // parts) * 21 // 20
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        for column in graph.T:
            np.add.at(votes, (np.arange(n), part[column]), 1)
            np.add.at(votes, (column, part), 1)
        size = np.bincount(part, minlength=parts)
        gain = votes - votes[np.arange(n), part][:, None]
        for row in np.argsort(-gain.max(1), kind="stable"):
            for to in np.argsort(-gain[row], kind="stable"):
                if gain[row, to] <= 0:
                    break
                if size[to] < room:
                    size[part[row]] -= 1
                    size[to] += 1
                    part[row] = to
                    break
    return part


def fit_router(rows: np.ndarray, part: np.ndarray, parts: int, steps: int = 200) -> np.ndarray:
    """Weights of a softmax classifier from a vector and 1 to its part, by gradient descent with momentum."""
    x = np.hstack([rows / np.linalg.norm(rows, axis=1).mean(), np.ones((len(rows), 1))])
    weights, speed, truth = np.zeros((x.shape[1], parts)), 0.0, np.eye(parts)[part]
    for _ in range(steps):
        scores = x @ weights
        odds = np.exp(scores - scores.max(1, keepdims=True))
        speed = 0.9 * speed - 4.0 * (x.T @ (odds / odds.sum(1, keepdims=True) - truth) / len(x) + 1e-5 * weights)
        weights = weights + speed
    weights[:-1] /= np.linalg.norm(rows, axis=1).mean()
    return weights


def probes_needed(rows: np.ndarray, graph: np.ndarray, weights: np.ndarray, recall: float) -> int:
    """How many parts to search so that this share of the sample's neighbours is found."""
    scores = rows @ weights[:-1] + weights[-1]
    order = np.argsort(np.argsort(-scores, axis=1), axis=1)
    home = scores.argmax(1)
    found = np.sort(order[np.arange(len(rows))[:, None], home[graph]], axis=None)
    return int(found[min(len(found) - 1, int(np.ceil(recall * len(found))))]) + 1


def approximate_top_k(vectors: DataFrame, vector: str, is_query: Column, k: int = 20, parts: int = 16, recall: float = 0.97) -> DataFrame:
    """Nearest rows by inner product for each query row, searched in its most probable parts.

    The partitions are learned from ``SAMPLE`` vectors at most (those with the
    smallest hash of ``vec_id``); every row is indexed. ``recall`` is the share of
    the sample's neighbours that the probed parts must hold. Zero vectors, null
    ones and those with null or non-finite components take no part. Returns
    ``query_id, rank, vec_id, score``; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vector).where(F.exists("vector", lambda x: x != 0))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    width = max((len(r["vector"]) for r in sample), default=1)
    x = np.array([r["vector"] + [0.0] * (width - len(r["vector"])) for r in sample]).reshape(len(sample), width)
    if len(x) <= parts * NEIGHBOURS:
        parts, weights, probes = 1, np.zeros((width + 1, 1)), 1
    else:
        graph = neighbour_graph(x, NEIGHBOURS)
        weights = fit_router(x, balanced_parts(graph, parts), parts)
        probes = probes_needed(x, graph, weights, recall)
    odds = F.array(*[score_of(w) for w in weights.T])
    by_odds = F.transform(F.array_sort(F.transform(odds, lambda s, i: F.struct((-s).alias("s"), i.alias("i")))), lambda p: p["i"])
    routed = rows.select("vec_id", "vector", F.slice(by_odds, 1, probes).alias("probes"))
    sizes = routed.groupBy(F.col("probes")[0].alias("part")).count().collect()  # a row for each part
    shards = spark.createDataFrame([(r["part"], -(-r["count"] // ROW_BLOCK)) for r in sizes], "part int, shards int")
    blocks = -(-routed.where(is_query).count() // QUERY_BLOCK) or 1
    number = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    each = lambda n, name: F.explode(F.sequence(F.lit(0), n - 1)).alias(name)
    right = routed.withColumn("part", F.col("probes")[0]).join(F.broadcast(shards), "part")
    right = right.select("vec_id", "vector", "part", number(F.col("shards")).alias("shard"), each(F.lit(blocks), "block"))
    left = routed.where(is_query).withColumn("part", F.explode("probes")).join(F.broadcast(shards), "part")
    left = left.select("vec_id", "vector", "part", number(F.lit(blocks)).alias("block"), each(F.col("shards"), "shard"))
    return search_blocks(left, right, ["part", "shard", "block"], k, "double", lambda held: lambda query: held @ query)


def score_of(weights: np.ndarray) -> Column:
    """One part's score of ``vector``: the inner product with its weights, and a constant."""
    terms = F.zip_with("vector", F.array(*[F.lit(float(w)) for w in weights[:-1]]), lambda a, b: F.coalesce(a, F.lit(0.0)) * F.coalesce(b, F.lit(0.0)))
    return F.aggregate(terms, F.lit(float(weights[-1])), lambda total, t: total + t)
