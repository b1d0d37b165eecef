"""Removing text that repeats across a corpus, found with a logarithmic family of suffix arrays.

A repeat of ``length`` bytes or more is a run of equal windows of that length.
Windows are grouped into suffixes: neighbouring windows that share the position
of the smallest hash inside them (their anchor) start one suffix. Equal text gives
equal anchors wherever it stands, so suffixes can only match under equal anchors,
and anchors seen once in the corpus drop out first.

What remains is indexed in batches, earlier documents first. Each batch becomes a
sorted suffix array, is merge-scanned against the levels already there for suffixes
that match as a whole, and two levels of one size merge into the next. Different
suffixes under one anchor may still match in part: their texts meet once, and
neighbours in sorted order are compared for matches of ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludometrics.llm.common import batch_of, discard, partitions, saved, text_slices
from ludometrics.llm.quality import mixed

#: Bytes of an anchor.
ANCHOR = 32
#: Text hashed at once; longer texts are cut into pieces that overlap by less than a window.
PIECE = 1 << 20
POSITION = np.uint64(4 * PIECE - 1)
#: Batches that a corpus is indexed in.
BATCHES = 4
#: Suffixes under one anchor that are compared in one group; more are dealt to several groups by their windows.
GROUP = 5_000
#: Text of suffixes compared at once.
COMPARED = 2 << 20
NO_ID = -(1 << 63)
KEYS = ["anchor", "suffix"]
#: A document is one text under one id; several texts may share an id, or have none.
DOC = ["doc_id", "text_hash"]
PLACE = [*DOC, "start", "windows"]
SUFFIX = pa.schema([("anchor", pa.int64()), ("suffix", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("known", pa.bool_())])
SUFFIX_SCHEMA = "anchor long, suffix long, doc_id long, text_hash long, start int, windows int, known boolean"
PART = pa.schema([("anchor", pa.int64()), ("slot", pa.int32()), ("slots", pa.int32()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("text", pa.binary())])
PART_SCHEMA = "anchor long, slot int, slots int, doc_id long, text_hash long, start int, windows int, text binary"
SPAN = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])
#: An odd factor and a number for each byte, for hashes of stretches from running sums.
FACTOR = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, for all positions of a piece."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(4 * PIECE, f, np.uint64))) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


class Stretches:
    """Hashes of stretches of some bytes, equal wherever equal stretches stand."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers()
        self.sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * up[: len(data)]))

    def all(self, size: int) -> np.ndarray:
        """Of ``size`` bytes from every position."""
        n = max(len(self.sums) - size, 0)
        return mixed((self.sums[size:] - self.sums[:n]) * self.down[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def least_in(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position."""
    n = 1
    while 2 * n <= width:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    return np.minimum(values[: len(values) - width + n], values[width - n :])


def suffixes_of(texts: list[bytes], length: int) -> tuple[np.ndarray, ...] | None:
    """Suffixes of short texts: text, start, number of windows, hash of the anchor, hash of the whole."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return None
    hashes = Stretches(data)
    grams = hashes.all(ANCHOR)
    at = least_in((grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64), length - ANCHOR + 1) & POSITION
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + length <= ends[text])
    if not len(inside):
        return None
    text, at = text[inside], at[inside].astype(np.int64)
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (at[1:] != at[:-1])))
    last = np.append(first[1:], len(text)) - 1
    text, start = text[first], inside[first]
    return text, start - (ends - sizes)[text], last - first + 1, grams[at[first]], hashes.of(start, inside[last] + length)


def pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, list[bytes], int]]:
    """Rows with their texts, about ``PIECE`` bytes at once; a longer text comes in pieces, with the place where each starts."""
    for batch in text_slices(batches, PIECE):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        if len(texts) > 1 or len(texts[0]) <= 2 * PIECE:
            yield batch, texts, 0
            continue
        for start in range(0, len(texts[0]) - length + 1, PIECE):
            yield batch, [texts[0][start : start + PIECE + length - 1]], start


def flagged(anchor: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Entries, with those marked whose anchor repeats in this slice; one probe for each such anchor tells the other slices."""
    _, code, times = np.unique(anchor, return_inverse=True, return_counts=True)
    known = times[code] > 1
    probe = np.flatnonzero(known)[np.unique(code[known], return_index=True)[1]]
    rows = [anchor.view(np.int64), *columns, known]
    probes = [rows[0][probe], *(np.zeros(len(probe), c.dtype) for c in rows[1:])]
    return batch_of(SUFFIX, **{f.name: np.concatenate(c) for f, c in zip(SUFFIX, zip(rows, probes))})


def only_repeated(entries: DataFrame) -> DataFrame:
    """Entries whose anchor occurs more than once.

    Marked ones pass on as they are and are spread evenly, so a passage in a third
    of all documents does not gather in one task; only the others meet by anchor.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, SUFFIX).combine_chunks()
        if len(table):
            _, code, times = np.unique(np.asarray(table["anchor"]), return_inverse=True, return_counts=True)
            keep = (np.asarray(table["known"]) | (times[code] > 1)) & (np.asarray(table["windows"]) > 0)
            # In order of the documents their columns take little room.
            yield from table.filter(pa.array(keep)).sort_by([(c, "ascending") for c in (*DOC, "start")]).to_batches()

    place = F.when(F.col("known"), F.xxhash64(*DOC, "start")).otherwise(F.col("anchor"))
    return entries.repartition(partitions(entries.sparkSession), place).mapInArrow(repeated, SUFFIX_SCHEMA).drop("known")


def suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Suffixes of every document whose anchor occurs more than once in the corpus."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, begin in pieces(batches, length):
            if found := suffixes_of(texts, length):
                text, start, windows, anchor, whole = found
                doc = [np.asarray(batch.column(c))[text] for c in DOC]
                yield flagged(anchor, mixed(whole, windows).view(np.int64), *doc, (start + begin).astype(np.int32), windows.astype(np.int32))

    return only_repeated(docs.mapInArrow(cut, SUFFIX_SCHEMA))


class SuffixLevels:
    """Suffix arrays of growing size: each distinct suffix with the place where it first occurs."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def scan(self, batch: DataFrame) -> DataFrame:
        """Add a batch of later documents; returns those of its suffixes that occur earlier."""
        own = batch.groupBy(*KEYS).agg(F.min(F.struct(*PLACE)).alias("first"))
        if self.levels:
            own = own.join(self.firsts().select(*KEYS), KEYS, "left_anti")
        own = saved(own.sortWithinPartitions(*KEYS))
        self.levels.append((0, own))
        later = saved(batch.join(self.firsts(), KEYS).where(F.struct(*PLACE) > F.col("first")).select(*PLACE))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((size + 1, saved(a.union(b).sortWithinPartitions(*KEYS))))
            discard(a)
            discard(b)
        return later

    def firsts(self) -> DataFrame:
        return union([level for _, level in self.levels])


def union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def texts_of(docs: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """Texts of the suffixes that share their anchor with different ones, each in the groups that its windows belong to."""
    several = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    runs = firsts.join(several, "anchor").select("anchor", "first.*", F.ceil(F.col("n") / GROUP).cast("int").alias("slots"))
    runs = runs.groupBy(*DOC).agg(F.collect_list(F.struct("anchor", "slots", "start", "windows")).alias("runs"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, PIECE):
            rows: list[tuple] = []
            for doc, text_hash, text, own in zip(*(c.to_pylist() for c in (batch.column("doc_id"), batch.column("text_hash"), batch.column("text").cast(pa.binary()), batch.column("runs")))):
                for run in own:
                    part = text[run["start"] : run["start"] + run["windows"] + length - 1]
                    slots = [0] if run["slots"] == 1 else np.unique(Stretches(np.frombuffer(part, np.uint8)).all(length) % np.uint64(run["slots"])).tolist()
                    rows += [(run["anchor"], slot, run["slots"], doc, text_hash, run["start"], run["windows"], part) for slot in slots]
            yield batch_of(PART, **dict(zip(PART.names, zip(*rows))))

    return docs.join(runs, DOC).select(*DOC, "text", "runs").mapInArrow(spread, PART_SCHEMA)


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor and slot, cut between groups as soon as ``COMPARED`` bytes have come together."""
    held: list[pa.RecordBatch] = []
    for batch in text_slices(batches, COMPARED):
        held.append(batch)
        if sum(b.column("text").nbytes for b in held) >= COMPARED:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor, slot = np.asarray(table["anchor"]), np.asarray(table["slot"])
            done = int(np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1])))[-1])
            if done:
                yield table.slice(0, done)
                held = table.slice(done).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def same_text(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int, step: int = 1 << 16) -> np.ndarray:
    """Whether the ``length`` bytes from each of two places are equal."""
    along = np.arange(length)
    return np.concatenate([(data[a[i : i + step, None] + along] == data[b[i : i + step, None] + along]).all(1) for i in range(0, len(a), step)] or [np.zeros(0, bool)])


def repeated_parts(table: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of windows that also stand in an earlier suffix of their group."""
    table = table.sort_by([(c, "ascending") for c in (*DOC, "start")]).combine_chunks()
    texts = table["text"].to_pylist()
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    begin, count = np.cumsum(sizes) - sizes, sizes - length + 1
    row = np.repeat(np.arange(len(texts)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at, hashes = begin[row] + inside, np.zeros(len(row), np.uint64)
    for low in range(0, len(data), PIECE):
        own = slice(*np.searchsorted(at, [low, low + PIECE]))
        hashes[own] = Stretches(data[low : low + PIECE + length]).all(length)[at[own] - low]
    anchor, slot, slots = (np.asarray(table[c]).astype(np.int64)[row] for c in ("anchor", "slot", "slots"))
    mine = np.flatnonzero((hashes % slots.astype(np.uint64)).astype(np.int64) == slot)
    _, first, code = np.unique(mixed(anchor[mine], hashes[mine]), return_index=True, return_inverse=True)
    again = np.flatnonzero(first[code] < np.arange(len(mine)))
    again = mine[again[same_text(data, at[mine[first[code[again]]]], at[mine[again]], length)]]
    new = np.flatnonzero(np.append(True, (row[again][1:] != row[again][:-1]) | (inside[again][1:] != inside[again][:-1] + 1))[: len(again)])
    windows = np.diff(np.append(new, len(again)))
    spans = {c: np.asarray(table[c])[row[again[new]]] for c in DOC}
    return batch_of(SPAN, **spans, start=np.asarray(table["start"])[row[again[new]]] + inside[again[new]], windows=windows)


def partly_repeated(docs: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """Windows of different suffixes under one anchor that also stand in an earlier one."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches):
            yield repeated_parts(table, length)

    parts = texts_of(docs, firsts, length).repartition("anchor", "slot").sortWithinPartitions("anchor", "slot")
    return parts.mapInArrow(compare, "doc_id long, text_hash long, start int, windows int")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans``, the unmerged (start, end) byte ranges of windows that also start earlier."""
    entries = saved(suffixes(docs, length))
    edges = sorted(set(entries.approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01)))
    family, found = SuffixLevels(), []
    for low, high in zip([None, *edges], [*edges, None]):
        batch = entries if low is None else entries.where(F.col("doc_id") > int(low))
        found.append(family.scan(batch if high is None else batch.where(F.col("doc_id") <= int(high))))
    discard(entries)
    found.append(saved(partly_repeated(docs, family.firsts(), length)))
    for _, level in family.levels:
        discard(level)
    span = F.struct(F.col("start"), (F.col("start") + F.col("windows") + length - 1).alias("end"))
    return union(found).groupBy(*DOC).agg(F.collect_set(span).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 100, carried: list[str] | None = None) -> DataFrame:
    """Take out every byte that a string of ``length`` bytes covers which also starts earlier in the corpus.

    Earlier means a smaller ``doc_id`` (null comes first), or a smaller start in
    the same document; texts that share an id are documents of their own, ordered
    by their hash. Strings are judged on the texts as given and never cross
    documents. Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining
    bytes) for each row, and the row's ``carried`` columns in the struct ``row``.
    Null texts count as empty; rows that repeat an id and its text count as one
    document; an empty table gives no rows.
    """
    row = F.struct(F.lit(0).alias("_"), *(carried or []))
    full = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), row.alias("row"))
    full = full.withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(full.select(*DOC, "text"), length)
    arrow = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc, text, own in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data, kept, at, runs = text.encode(), [], 0, 0
                for start, end in sorted((s["start"], min(s["end"], len(data))) for s in own or []):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((None if doc == NO_ID else doc, len(data), len(data) - len(kept), runs, kept))
            out = batch_of(arrow, **dict(zip(arrow.names, zip(*rows))))
            yield pa.record_batch([*out.columns, batch.column("row")], [*arrow.names, "row"])

    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, row {full.schema['row'].dataType.simpleString()}"
    return full.join(spans, DOC, "left").select("doc_id", "text", "spans", "row").mapInArrow(cut, schema)
