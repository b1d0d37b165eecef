"""Log probabilities of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs. The model lies in the shared checkpoint folder
as sorted arrays, cut into buckets: word hashes (a word's number is its place),
pair keys, and their counts. Workers map these files into memory and look up a
whole slice of documents at once in sorted order, so none of them loads the model.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludometrics.llm.common import batch_of, id_and_text, partitions, saved, text_slices
from ludometrics.llm.quality import mixed, words_of

#: Text counted at once; pairs that repeat inside it leave as one.
COUNT_BYTES = 24 << 20
PARTS = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])
PARTS_SCHEMA = "bucket int, keys binary, values binary"
LARGE = 255
END = xxhash.xxh64_intdigest("")


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words (A-Z in lower case) and one end token, and the text of each."""
    words, text = words_of(pc.ascii_lower(texts))
    names = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()] + [END], np.uint64)
    code = np.concatenate([np.asarray(words.indices), np.full(len(texts), len(names) - 1)]).astype(np.int64)
    text = np.concatenate([text, np.arange(len(texts))])
    order = np.argsort(text, kind="stable")
    return names[code[order]], text[order]


def word_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of the hash, so that the files together are one sorted array."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def pair_bucket(pairs: np.ndarray, buckets: int) -> np.ndarray:
    """Pairs are dealt by their hash, so that a frequent word's pairs do not meet in one bucket."""
    return (mixed(5, pairs) >> np.uint64(20)).astype(np.int64) % buckets


def dealt(bucket: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with its keys and values; these arrive sorted by key and stay so."""
    order = np.argsort(bucket, kind="stable")
    held, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first[1:], len(order))
    pack = lambda x: [x[order[a:b]].tobytes() for a, b in zip(first, ends)]
    return batch_of(PARTS, bucket=held.astype(np.int32), keys=pack(keys), values=pack(values))


def summed(table: pa.Table, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all rows, sorted, and the sums of their values."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint32).reshape(-1, width)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values[order].astype(np.int64), first) if len(first) else np.zeros((0, width), np.int64)


def store(folder: str, name: str, bucket: int, array: np.ndarray) -> None:
    """Write a file whole or not at all, so that a repeated task does no harm."""
    path = f"{folder}/{name}-{bucket}.npy"
    with open(part := f"{path}.{uuid.uuid4().hex}", "wb") as file:
        np.save(file, array)
    os.replace(part, path)


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str, bucket: int) -> np.ndarray | None:
    """A stored array mapped into memory; None for a bucket that holds nothing."""
    path = f"{folder}/{name}-{bucket}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def found_in(array: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` lie in a sorted array, and which of them do."""
    at = np.minimum(np.searchsorted(array, keys), len(array) - 1)
    return at, array[at] == keys


def share_of(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from how many keys have counts 1 to 4."""
    n1, n2, n3, n4 = np.maximum(counts[:4].astype(float), 1)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


class BigramModel:
    """A stored model; ``starts`` has the first word number of each bucket and, last, how many words there are."""

    def __init__(self, folder: str, buckets: int):
        self.folder, self.buckets = folder, buckets
        self.starts = np.zeros(buckets + 1, np.int64)
        self.tokens = self.pairs = 0
        self.pair_discounts = self.word_discounts = np.zeros(4)
        self.kept_back = 1.0  # share of the word probabilities that all words, known or not, divide equally

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers; -1 for unknown words."""
        distinct, code = np.unique(hashes, return_inverse=True)
        out = np.full(len(distinct), -1)
        edges = np.searchsorted(word_bucket(distinct, self.buckets), np.arange(self.buckets + 1))
        for b in np.flatnonzero(np.diff(edges)):
            if (words := mapped(self.folder, "words", b)) is not None:
                at, known = found_in(words, distinct[edges[b] : edges[b + 1]])
                out[edges[b] : edges[b + 1]] = np.where(known, at + self.starts[b], -1)
        return out[code]

    def facts(self, words: np.ndarray) -> np.ndarray:
        """Of each known word: count, pairs it starts that occur once, twice and more often, and words it follows."""
        distinct, code = np.unique(words, return_inverse=True)
        out = np.zeros((len(distinct), 5))
        edges = np.searchsorted(distinct, self.starts)
        for b in np.flatnonzero(np.diff(edges)):
            own = distinct[edges[b] : edges[b + 1]] - self.starts[b]
            out[edges[b] : edges[b + 1], 0] = mapped(self.folder, "counts", b)[own]
            if (more := mapped(self.folder, "contexts", b)) is not None:
                out[edges[b] : edges[b + 1], 1:] = more[own]
        return out[code]

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        distinct, code = np.unique(pairs, return_inverse=True)
        out, bucket = np.zeros(len(distinct), np.int64), pair_bucket(distinct, self.buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        for b in np.flatnonzero(np.diff(edges)):
            if (keys := mapped(self.folder, "pairs", b)) is None:
                continue
            own = order[edges[b] : edges[b + 1]]
            at, known = found_in(keys, distinct[own])
            count = np.where(known, mapped(self.folder, "times", b)[at], 0).astype(np.int64)
            large = count == LARGE
            if large.any():
                count[large] = mapped(self.folder, "large", b)[np.searchsorted(mapped(self.folder, "large_pairs", b), distinct[own][large])]
            out[own] = count
        return out[code]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        hashes, text = token_hashes(texts)
        words, vocabulary = self.numbers(hashes), int(self.starts[-1])
        known, total = words >= 0, lambda x: np.bincount(text, x, len(texts))
        facts = np.zeros((len(words), 5))
        facts[known] = self.facts(words[known])
        base = np.log10((facts[:, 0] + 1) / (self.tokens + vocabulary + 1))
        before = np.append(-1, words[:-1])
        first = np.append(True, text[1:] != text[:-1])
        end = self.numbers(np.array([END], np.uint64))[0]
        before[first] = end
        context = np.zeros_like(facts)
        context[before >= 0] = self.facts(before[before >= 0])
        both = known & (before >= 0)
        times = np.zeros(len(words), np.int64)
        times[both] = self.pair_counts(before[both].astype(np.uint64) << np.uint64(32) | words[both].astype(np.uint64))
        follows = facts[:, 4]
        word = (follows - self.word_discounts[np.minimum(follows, 3).astype(int)]) / max(self.pairs, 1) + self.kept_back / (vocabulary + 1)
        seen = np.maximum(context[:, 0], 1)
        share = np.where(context[:, 0] > 0, context[:, 1:4] @ self.pair_discounts[1:] / seen, 1.0)
        chance = (times - self.pair_discounts[np.minimum(times, 3)]) / seen + share * word
        return {"n_tokens": np.bincount(text, minlength=len(texts)), "n_known": total(known).astype(np.int64), "base_score": total(base), "score": total(np.log10(chance))}


def shared_folder(docs: DataFrame) -> str:
    """A new folder for the model's files, which every worker must be able to open."""
    place = docs.sparkSession.sparkContext.getCheckpointDir() or ""
    if not place.startswith(("file:", "/")):
        raise ValueError("spark.checkpoint.dir must be a mounted folder here, because workers map its files into memory")
    path = f"/{place.removeprefix('file:').lstrip('/')}/bigrams-{uuid.uuid4().hex}"
    os.makedirs(path)
    return path


def fit_bigrams(docs: DataFrame, folder: str) -> BigramModel:
    """Count the texts of ``docs`` into a model stored in ``folder``."""
    buckets = partitions(docs.sparkSession)
    model = BigramModel(folder, buckets)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COUNT_BYTES):
            words, times = np.unique(token_hashes(batch.column("text"))[0], return_counts=True)
            yield dealt(word_bucket(words, buckets), words, times.astype(np.uint32))

    def keep_words(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        words, times = summed(table)
        store(folder, "words", bucket, words)
        store(folder, "counts", bucket, times[:, 0])
        return pa.table({"bucket": [bucket], "n": [len(words)], "tokens": [int(times.sum())]})

    sizes = docs.mapInArrow(count_words, PARTS_SCHEMA).groupBy("bucket").applyInArrow(keep_words, "bucket long, n long, tokens long").collect()
    for row in sizes:
        model.starts[row["bucket"] + 1] = row["n"]
        model.tokens += row["tokens"]
    model.starts = np.cumsum(model.starts)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COUNT_BYTES):
            hashes, text = token_hashes(batch.column("text"))
            words = model.numbers(hashes).astype(np.uint64)
            before = np.append(words[-1:], words[:-1])  # an end token stands before each text
            pairs, times = np.unique(before << np.uint64(32) | words, return_counts=True)
            yield dealt(pair_bucket(pairs, buckets), pairs, times.astype(np.uint32))

    def keep_pairs(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        pairs, times = summed(table)
        times = times[:, 0]
        store(folder, "pairs", bucket, pairs)
        store(folder, "times", bucket, np.minimum(times, LARGE).astype(np.uint8))
        store(folder, "large_pairs", bucket, pairs[times >= LARGE])
        store(folder, "large", bucket, times[times >= LARGE])
        before, word = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
        ids = np.unique(np.concatenate([before, word]))
        facts = np.stack([np.bincount(np.searchsorted(ids, x), minlength=len(ids)) for x in (before[times == 1], before[times == 2], before[times > 2], word)], 1)
        out = dealt(np.searchsorted(model.starts, ids.astype(np.int64), "right") - 1, ids, facts.astype(np.uint32))
        seen = np.bincount(np.minimum(times, 5), minlength=6)[1:5]
        return pa.Table.from_batches([out, batch_of(PARTS, bucket=[-1], keys=[np.arange(5, dtype=np.uint64).tobytes()], values=[np.append(seen, len(pairs)).astype(np.uint32).tobytes()])])

    def keep_contexts(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket < 0:
            return pa.table({"kind": ["pairs"], "seen": [summed(table)[1][:, 0].tolist()]})
        ids, facts = summed(table, 4)
        whole = np.zeros((model.starts[bucket + 1] - model.starts[bucket], 4), np.uint32)
        whole[ids.astype(np.int64) - model.starts[bucket]] = facts
        store(folder, "contexts", bucket, whole)
        return pa.table({"kind": ["words"], "seen": [np.bincount(np.minimum(whole[:, 3], 5), minlength=6)[1:].tolist()]})

    parts = docs.mapInArrow(count_pairs, PARTS_SCHEMA).groupBy("bucket").applyInArrow(keep_pairs, PARTS_SCHEMA)
    seen = {"pairs": np.zeros(5), "words": np.zeros(5)}
    for row in parts.groupBy("bucket").applyInArrow(keep_contexts, "kind string, seen array<long>").collect():
        seen[row["kind"]] += row["seen"]
    model.pairs = int(seen["pairs"][4])
    model.pair_discounts, model.word_discounts = share_of(seen["pairs"]), share_of(seen["words"])
    if model.pairs:
        model.kept_back = float(seen["words"] @ model.word_discounts[[1, 2, 3, 3, 3]]) / model.pairs
    return model


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text under a model of those where ``learn`` holds (a condition on ``doc_id``).

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per row:
    ``base_score`` is the add-one unigram log10 probability, ``score`` the model's.
    Null texts count as empty: they hold an end token. Without texts to learn from,
    every token is unknown and has probability 1.
    """
    docs = id_and_text(docs)
    saved(docs.limit(0))  # sets the checkpoint folder where it is unset
    folder = shared_folder(docs)
    model = fit_bigrams(docs.where(learn), folder)
    arrow = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch_of(arrow, doc_id=batch.column("doc_id"), train_tokens=np.full(len(batch), model.tokens), **model.score(batch.column("text")))

    scores = saved(docs.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
    shutil.rmtree(folder)
    return scores
