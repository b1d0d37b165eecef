"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

A table key joins two of a few small groups of minhashes. Every pair of groups
gives a key, so that few minhashes serve many tables. What is compared are distinct
shingle sets, whichever documents have them. Sets that share a key are gathered
round the first set of that table entry, where an inverted index finds exact overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludometrics.llm.common import batch_of, discard, id_and_text, saved, text_slices
from ludometrics.llm.quality import mixed, words_of

#: Groups of two minhashes; 12 give 66 keys, of which a pair at similarity 0.8 misses all with a chance of 1 in 10,000.
GROUPS, GROUP_SIZE = 12, 2
#: Minhashes whose low bytes form a document's sketch, and the share of equal bytes from which a candidate is worth comparing.
SKETCH, SKETCH_LEAST = 64, 0.35
#: Sets and shingles of a block; larger gatherings are cut into blocks. Comparing takes about 60 bytes a shingle.
BLOCK, BLOCK_SHINGLES = 2048, 3 << 20
#: A document is one text under one id; several texts may share an id, or have none.
DOC = ["doc_id", "text_hash"]
NO_ID = -(1 << 63)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``size``-word shingles of each text, sorted, and where each text's start. Shorter texts have one."""
    words, text = words_of(pc.ascii_lower(texts))
    names = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    word = names[np.asarray(words.indices)] if len(words) else np.zeros(0, np.uint64)
    count = np.bincount(text, minlength=len(texts))
    n = max(len(word) - size + 1, 0)
    whole = text[size - 1 :] == text[:n]
    found = [(text[:n][whole], mixed(size, *(word[i : n + i] for i in range(size)))[whole] if n else word[:0])]
    starts = np.cumsum(count) - count
    for short in range(1, size):
        rows = np.flatnonzero(count == short)
        found.append((rows, mixed(short, *(word[starts[rows] + i] for i in range(short)))[: len(rows)]))
    text, shingle = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))[: len(text)]
    return shingle[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def minhashes(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``SKETCH`` minhashes of each non-empty set."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
    starts = at[:-1][np.diff(at) > 0]
    return np.stack([np.minimum.reduceat(shingles * f, starts) for f in factors], 1) if len(starts) else np.zeros((0, SKETCH), np.uint64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, keys, sketch`` of each row; ``node`` stands for the shingle set, null without shingles."""
    arrow = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("keys", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, at = shingle_sets(batch.column("text"), size)
            held = np.flatnonzero(np.diff(at))
            hashes = minhashes(shingles, at)
            groups = [mixed(i, *hashes.T[i * GROUP_SIZE : (i + 1) * GROUP_SIZE]) for i in range(GROUPS)]
            keys = np.stack([mixed(i * GROUPS + j, groups[i], groups[j]) for i, j in combinations(range(GROUPS), 2)], 1)
            whole = mixed(np.add.reduceat(mixed(3, shingles), at[held]), np.diff(at)[held]) if len(held) else np.zeros(0, np.uint64)
            out = {"node": [None] * len(batch), "keys": [None] * len(batch), "sketch": [None] * len(batch)}
            for row, total, own, sketch in zip(held, whole.view(np.int64).tolist(), keys.view(np.int64), hashes.astype(np.uint8)):
                out["node"][row], out["keys"][row], out["sketch"][row] = total, own, sketch.tobytes()
            yield batch_of(arrow, doc_id=batch.column("doc_id"), text_hash=batch.column("text_hash"), n_shingles=np.diff(at), **out)

    return docs.mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, node long, keys array<long>, sketch binary")


def alike(pairs: DataFrame) -> DataFrame:
    """Pairs whose sketches agree in ``SKETCH_LEAST`` of their bytes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH) for c in ("sketch", "its_sketch"))
            yield batch.select(["center", "node"]).filter(pa.array((a == b).mean(1) >= SKETCH_LEAST))

    return pairs.mapInArrow(compare, "center long, node long")


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest id that links of ``percent`` similarity lead to, from the exact overlap of all pairs."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    postings, first = owner[order], np.searchsorted(code[order], np.arange(len(values) + 1))
    ends = np.cumsum(size)
    root = np.arange(len(sets))
    for i in range(len(sets)):
        own = code[ends[i] - size[i] : ends[i]]
        shared = np.zeros(len(sets), np.int64)
        count = first[own + 1] - first[own]
        stop = np.cumsum(count)
        np.add.at(shared, postings[np.repeat(first[own] - stop + count, count) + np.arange(count.sum())], 1)
        near = np.flatnonzero(100 * shared >= percent * (size + size[i] - shared))
        groups = np.unique(root[near])
        if len(groups) > 1:
            root[np.isin(root, groups)] = groups[0]
            if (root == root[0]).all():  # no further pair can change the groups
                break
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return least[root]


def in_blocks(gathered: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """Members of gatherings with their block, and how many blocks the gathering has (``name`` and ``name`` + ``s``)."""
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    counts = gathered.join(sizes, "node").groupBy("center").agg(blocks.alias(f"{name}s"))
    return gathered.join(counts, "center").withColumn(name, F.pmod(F.xxhash64("node"), F.col(f"{name}s")).cast("int"))


def each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def compared(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All sets of one center, block and part against each other.

    Returns ``center, node, other`` (the smallest set that links lead to there) and
    ``apart``, whether the center is not among what the set is linked with.
    """
    places = members.groupBy("node").agg(F.collect_list(F.struct("center", "block", "part")).alias("places"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, at = shingle_sets(batch.column("text"), size)
            sets = pa.array([shingles[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
            yield pa.record_batch([batch.column("node"), batch.column("places"), sets], ["node", "places", "shingles"])

    sets = texts.join(places, "node").select("node", "text", "places").mapInArrow(shingled, "node long, places array<struct<center:long,block:int,part:int>>, shingles binary")
    sets = sets.select("node", "shingles", F.inline("places"))

    def link(table: pa.Table) -> pa.Table:
        nodes, center = np.asarray(table["node"]), table["center"][0].as_py()
        to = linked(nodes, [np.frombuffer(b, np.uint64) for b in table["shingles"].to_pylist()], percent)
        home = to[nodes == center]
        return pa.table({"center": np.full(len(nodes), center), "node": nodes, "other": to, "apart": to != home[0] if len(home) else np.zeros(len(nodes), bool)})

    return sets.groupBy("center", "block", "part").applyInArrow(link, "center long, node long, other long, apart boolean")


def confirmed(near: DataFrame, texts: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``node, other`` that connect all similar sets of each gathering (``center, node``).

    Every block meets the center first. What links with it is connected across
    blocks; only the sets left apart have to meet the other blocks as well, so large
    groups of near copies cost no more than their size.
    """
    members = saved(in_blocks(near, sizes, "block"))
    centers = members.select("center", "blocks").distinct().select("center", F.col("center").alias("node"), each("blocks").alias("block"))
    first = saved(compared(members.select("center", "node", "block").union(centers).withColumn("part", F.lit(0)), texts, size, percent))
    apart = first.where("apart").select("center", "node").join(members.where("blocks > 1").select("center", "node", "blocks"), ["center", "node"])
    apart = saved(in_blocks(apart, sizes, "part"))
    others = members.join(apart.select("center", "parts").distinct(), "center").select("center", "node", "block", each("parts").alias("part"))
    again = others.union(apart.select("center", "node", each("blocks").alias("block"), "part")).distinct()
    links = first.select("node", "other").union(compared(again, texts, size, percent).select("node", "other"))
    links = saved(links.where("node <> other").distinct())
    discard(members, first, apart)
    return links


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest one that its links lead to (``least``), for every linked node.

    Each round points neighbours at the smallest id near them; chains halve, so rounds grow with the logarithm of their length.
    """
    links, before = saved(links.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"))), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        old, links = links, saved(small.select("a", F.col("m").alias("b")).union(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("least"))
        before = now
        discard(old)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles overlap by ``percent`` or more, directly or in a chain.

    Returns a row per row of ``docs``: ``doc_id, n_shingles, component_id`` (the
    smallest id of its group), ``kept`` (whether it is the group's first document) and
    ``text_hash``. Words are compared with A-Z in lower case. Null and empty texts have
    no shingles and link with nothing. Texts that share an id, or have none, are
    documents of their own; rows that repeat an id and its text are one document.
    """
    docs = id_and_text(docs).withColumns({"doc_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text_hash": F.xxhash64(F.coalesce("text", F.lit("")))})
    signed = saved(signatures(docs, size))
    place = F.struct((F.col("doc_id") == NO_ID).alias("no_id"), *DOC)  # documents with an id come first
    nodes = saved(signed.where("n_shingles > 0").groupBy("node").agg(F.min(place).alias("first"), *[F.any_value(c).alias(c) for c in ("n_shingles", "keys", "sketch")]))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    tables = keyed.groupBy("key").agg(F.min("node").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = keyed.join(tables, "key").where("node <> center").select("center", "node").distinct()
    near = near.join(nodes.select("node", "sketch"), "node")
    near = saved(alike(near.join(nodes.select(F.col("node").alias("center"), F.col("sketch").alias("its_sketch")), "center")))
    wanted = near.select("node").union(near.select("center")).distinct().join(nodes.select("node", "first"), "node").select("node", "first.*")
    texts = saved(docs.join(wanted, DOC).groupBy(*DOC, "node").agg(F.any_value("text").alias("text")).select("node", "text"))
    links = confirmed(near, texts, nodes.select("node", "n_shingles"), size, percent)
    discard(near, texts)
    groups = components(links)
    groups = nodes.select("node", "first").join(groups, "node", "left").withColumn("least", F.coalesce("least", "node"))
    heads = groups.groupBy("least").agg(F.min("first").alias("head"))
    rows = signed.select(*DOC, "n_shingles", "node").join(groups.join(heads, "least").select("node", "head"), "node", "left")
    head = F.coalesce("head", place)
    visible = lambda c: F.when(c != NO_ID, c)
    return rows.select(visible(F.col("doc_id")).alias("doc_id"), "n_shingles", visible(head["doc_id"]).alias("component_id"), (head == place).alias("kept"), "text_hash")
