"""Nearest vectors: exact search by term-at-a-time scoring, and approximate search over learned partitions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of each side that meet in one task.
QUERY_BLOCK, ROW_BLOCK = 1024, 8192


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` as doubles, without vectors that are null or hold a null or a non-finite component.

    Rows that repeat a ``vec_id`` count once, with the smallest of their vectors.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).where(~bad)
    rows = kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def split_of(n: int, block: int) -> Column:
    """A row's block out of as many as hold ``n`` rows."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(-(-n // block) or 1)).cast("int")


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as rows; shorter vectors end in zeros."""
    table = table.sort_by("vec_id").combine_chunks()
    column = table["vector"].combine_chunks()
    sizes, flat = np.diff(np.asarray(column.offsets)), np.asarray(column.flatten())
    rows = np.zeros((len(sizes), sizes.max(initial=1)), flat.dtype)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = flat
    return np.asarray(table["vec_id"]), rows


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to earlier positions."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    return np.arange(len(scores))


def search_blocks(queries: DataFrame, rows: DataFrame, keys: list[str], k: int, kind: str, scorer: Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """Each query's ``k`` best rows other than itself, from blocks of queries and rows that share ``keys``.

    ``scorer`` prepares a block of rows and returns the function that scores one
    query against all of them. Only ``k`` rows per query leave a block.
    """
    arrow = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if kind == "long" else pa.float64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return arrow.empty_table()
        (query_ids, asked), (ids, held) = matrix(left), matrix(right)
        width = max(asked.shape[1], held.shape[1])
        asked, held = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (asked, held))
        score = scorer(held)
        out = []
        for query, vector in zip(query_ids, asked):
            scores = score(vector)
            own = np.searchsorted(ids, query)
            others = np.delete(scores, own) if own < len(ids) and ids[own] == query else scores
            top = best(others, k)
            at = top + (top >= own) * (len(others) < len(scores))
            out.append((np.full(len(at), query), ids[at], scores[at]))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=arrow)

    queries = queries.toDF(*queries.columns)  # both sides come from one table
    pairs = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, f"query_id long, vec_id long, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def term_at_a_time(rows: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Postings of each term; a query scatters its weighted postings into one dense array of scores."""
    postings = []
    for weights in np.ascontiguousarray(rows.T):
        at = np.flatnonzero(weights)
        postings.append((slice(None), weights) if len(at) == len(weights) else (at, weights[at]))

    def score(query: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(rows), rows.dtype)
        for term in np.flatnonzero(query):
            at, weights = postings[term]
            scores[at] += query[term] * weights
        return scores

    return score


def exact_top_k(vectors: DataFrame, vector: str, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query's and the other rows' components, as floor(``scale`` * x).

    Queries are the rows where ``is_query`` holds (a condition on ``vec_id``);
    they meet all rows, block by block. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller ``vec_id``. An empty table gives no rows.
    """
    rows = usable(vectors, vector).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    asked = rows.where(is_query)
    n, n_asked = rows.count(), asked.count()
    parts, blocks = -(-n // ROW_BLOCK) or 1, -(-n_asked // QUERY_BLOCK) or 1
    each = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    left = asked.select("vec_id", "vector", split_of(n_asked, QUERY_BLOCK).alias("block"), each(parts, "part"))
    right = rows.select("vec_id", "vector", split_of(n, ROW_BLOCK).alias("part"), each(blocks, "block"))
    return search_blocks(left, right, ["block", "part"], k, "long", term_at_a_time)
