"""Finding the words of documents that also stand in benchmark items, by a prefix-filtered set join.

An item is cut into windows of consecutive words. A document holds a window only
if it holds all of the window's shingles, so the one that is rarest in the corpus
is enough to join on. Where it stands in a document tells where the window would
start and whether it fits; only then are all words compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludometrics.llm.common import batch_of, hash_filter, passing, respelled, saved, text_slices
from ludometrics.llm.quality import mixed, words_of

#: Words of a shingle; shorter windows have shorter ones.
SHINGLE = 3
NO_ID = -(1 << 63)
#: A document is one text under one id.
DOC = ["doc_id", "text_hash"]
#: Digits, small letters and everything beyond ASCII belong to words; capitals become small.
LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)], np.uint8)


def shingled(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, list[np.ndarray]]:
    """Words of all texts, the text of each, and hashes of the shingles of 1, 2, ... words that start at each (0: the text ends before)."""
    words, text = words_of(respelled(texts, LETTERS))
    names = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    word = names[np.asarray(words.indices)] if len(words) else np.zeros(0, np.uint64)
    hashes = []
    for size in range(1, SHINGLE + 1):
        n = max(len(word) - size + 1, 0)
        own = np.zeros(len(word), np.uint64)
        own[:n] = np.where(text[:n] == text[size - 1 :][:n], mixed(size, *(word[i : n + i] for i in range(size))), np.uint64(0))
        hashes.append(own)
    return words, text, hashes


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id, window`` (its words) and ``shingles`` (their hashes in order) of every item; a shorter item is one window."""
    arrow = pa.schema([("item_id", items.schema["item_id"].dataType.typeName() == "string" and pa.string() or pa.int64()), ("window", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, text, hashes = shingled(batch.column("text"))
            spelled, rows = words.dictionary.take(words.indices).to_pylist(), []
            at = np.searchsorted(text, np.arange(len(batch) + 1)).tolist()
            for item, a, b in zip(batch.column("item_id").to_pylist(), at, at[1:]):
                length = min(size, b - a)
                own = hashes[min(SHINGLE, length) - 1].view(np.int64)
                for i in range(a, b - length + 1 if length else a):
                    rows.append((item, spelled[i : i + length], own[i : i + length - min(SHINGLE, length) + 1].tolist()))
            if rows:
                yield batch_of(arrow, **dict(zip(arrow.names, zip(*rows))))

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(cut, f"item_id {kind}, window array<string>, shingles array<long>")


def shingle_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``token, n``: how often each wanted shingle stands in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    arrow = pa.schema([("token", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [h[passing(shared.value, h)] for h in shingled(batch.column("text"))[2]]
            tokens, times = np.unique(np.concatenate(found), return_counts=True)
            yield batch_of(arrow, token=tokens.view(np.int64), n=times)

    return docs.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def places_of(docs: DataFrame, wanted: np.ndarray, size: int) -> DataFrame:
    """``doc_id, text_hash, n_words`` and ``places``: where wanted shingles stand (``at``), with the ``size`` words on either side that a window may reach."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    place = pa.struct([("token", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.string()))])
    arrow = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_words", pa.int64()), ("places", pa.list_(place))])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, text, hashes = shingled(batch.column("text"))
            first = np.searchsorted(text, np.arange(len(batch) + 1)).tolist()
            places: list[list[dict]] = [[] for _ in range(len(batch))]
            for own in hashes:
                for at in np.flatnonzero(passing(shared.value, own) & (own != 0)).tolist():
                    row = int(text[at])
                    low, high = max(first[row], at - size + 1), min(first[row + 1], at + size)
                    around = words.dictionary.take(words.indices[low:high]).to_pylist()
                    places[row].append({"token": int(own[at].view(np.int64)), "at": at - first[row], "before": at - low, "around": around})
            yield batch_of(arrow, doc_id=batch.column("doc_id"), text_hash=batch.column("text_hash"), n_words=np.diff(first), places=places)

    return docs.mapInArrow(look, "doc_id long, text_hash long, n_words long, places array<struct<token:long,at:long,before:int,around:array<string>>>")


def find_items(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Where windows of ``size`` words of benchmark items stand in documents.

    ``items`` has ``item_id`` and ``text``; an item with fewer words is one window,
    one without words is none. Words are runs of digits, letters and characters
    beyond ASCII, compared with A-Z in lower case. Returns a row per row of
    ``docs``: ``doc_id, n_words, spans`` (word ranges, end exclusive, of all windows
    found, by start; they may overlap), ``n_hit`` (words inside any of them) and
    ``item_ids`` (of the items that the windows come from, sorted). Null texts have
    no words; an item without an id marks words but is not listed.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    windows = saved(item_windows(items.select("item_id", F.coalesce("text", F.lit("")).alias("text")), size).distinct())
    counts = shingle_counts(docs, hash_filter(windows.select(F.explode("shingles"))))
    shingles = windows.select("item_id", "window", F.posexplode("shingles").alias("offset", "token")).join(counts, "token", "left")
    rarest = shingles.groupBy("item_id", "window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")).alias("prefix"))
    prefixes = saved(rarest.where("prefix.n > 0").select("item_id", "window", "prefix.token", "prefix.offset"))
    rows = saved(places_of(docs, hash_filter(prefixes.select("token")), size))
    near = rows.select(*DOC, F.inline("places")).join(prefixes, "token")
    fits = near.where("before >= offset AND size(around) - before >= size(window) - offset")
    hits = fits.where("slice(around, before - offset + 1, size(window)) = window")
    span = F.struct((F.col("at") - F.col("offset")).alias("start"), (F.col("at") - F.col("offset") + F.size("window")).alias("end"))
    found = hits.groupBy(*DOC).agg(F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    whole = rows.drop("places").join(found, DOC, "left")
    empty = lambda c: F.coalesce(c, F.array().cast(whole.schema[c].dataType)).alias(c)
    whole = whole.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_words", empty("spans"), empty("item_ids"))
    return whole.withColumn("n_hit", F.expr("aggregate(spans, (0L AS upto, 0L AS hit), (done, s) -> "
                                            "(greatest(done.upto, s.end) AS upto, done.hit + greatest(0L, s.end - greatest(done.upto, s.start)) AS hit), done -> done.hit)"))
