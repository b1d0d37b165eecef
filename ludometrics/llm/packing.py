"""Packing tokenised documents into training sequences of a fixed length.

Documents of one length are interchangeable, so the packing problem is a count
for each length, at most ``capacity`` numbers however large the corpus is. The
plan is made on those counts: a dominance reduction first fixes sequences that
no other choice can beat, then best-fit-decreasing fills the rest. Spark
tokenises, counts, ranks the pieces within their length and joins them to the
plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludometrics.llm.bpe import encoder
from ludometrics.llm.common import batch_of, id_and_text, partitions, saved, text_slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """One row per piece of each document's ids and ``end_id``. Only longer documents are cut; their first piece is the short one."""
    arrow = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for batch in text_slices(batches):
            ids, bounds = bpe.encode(batch.column("text"))
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                own = np.append(ids[a:b], end_id).astype("<u4")
                edges = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                rows += [(doc, k, x, y - x, zlib.crc32(own[x:y])) for k, (x, y) in enumerate(zip(edges, edges[1:]))]
            yield batch_of(arrow, **dict(zip(arrow.names, zip(*rows))))

    return id_and_text(docs).mapInArrow(cut, PIECE_SCHEMA)


def reduce_by_dominance(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix sequences that some best packing contains, taking their pieces out of ``counts``.

    For the longest piece ``a``, let ``k`` be the longest that fits beside it.
    Whatever else could share a sequence with ``a`` fits in the place of ``k``
    when ``k`` fills the room exactly, when no two pieces fit together, or when
    the largest fitting pair is no longer than ``k`` and no three fit. Then
    {a, k} dominates every alternative and is fixed, for as many pieces as there are.
    """
    fixed: list[tuple[tuple[int, ...], int]] = []
    lengths = sorted(x for x in counts if counts[x] > 0)
    for a in reversed(lengths.copy()):
        while counts[a]:
            room = capacity - a
            counts[a] -= 1
            here = lengths[: bisect_left(lengths, room + 1)]
            k = next((x for x in reversed(here) if counts[x]), 0)
            counts[a] += 1
            if k and k != room:
                left = [x for x in here if counts[x] - (x == a)]
                small = [x for x in left for _ in range(min(3, counts[x] - (x == a)))][:3]
                if len(small) >= 2 and small[0] + small[1] <= room and (sum(small) <= room and len(small) == 3 or longest_pair(left, counts, room) > k):
                    break
            n = counts[a] if not k else counts[a] // 2 if k == a else min(counts[a], counts[k])
            fixed.append(((a, k) if k else (a,), n))
            counts[a] -= n
            if k:
                counts[k] -= n
    return fixed


def longest_pair(lengths: list[int], counts: Counter, room: int) -> int:
    """The largest sum of two pieces that fits in ``room``."""
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or low == high and counts[lengths[low]] < 2:
            high -= 1
        else:
            best = max(best, total)
            low += 1
    return best


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest sequence that holds it; like sequences are handled together."""
    rooms: list[tuple[int, tuple[int, ...]]] = []
    many: Counter = Counter()

    def put(held: tuple[int, ...], n: int) -> None:
        if n:
            if not many[held]:
                insort(rooms, (capacity - sum(held), held))
            many[held] += n

    for a in sorted((x for x in counts if counts[x]), reverse=True):
        n = counts[a]
        while n:
            i = bisect_left(rooms, (a, ()))
            room, held = rooms[i] if i < len(rooms) else (capacity, ())
            each = min(room // a, n)
            bins = min(n // each, many[held]) if held else n // each
            if held:
                many[held] -= bins
                if not many[held]:
                    rooms.pop(i)
            put((*held, *[a] * each), bins)
            n -= bins * each
    return [(held, n) for held, n in many.items() if n]


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, offset): pieces of a length, by rank, to sequences."""
    left = Counter(counts)
    used: Counter = Counter()
    rows, sequence = [], 0
    for held, n in [*reduce_by_dominance(left, capacity), *best_fit(left, capacity)]:
        offset = 0
        for a in held:
            rows.append((a, used[a], used[a] + n, sequence, offset))
            used[a] += n
            offset += a
        sequence += n
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as the plan finds.

    Returns for each piece ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. A null or empty text is one piece that holds the end
    id alone; repeated rows are packed once each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(token_pieces(docs, tokenizer, capacity).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(partitions(spark)))))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("nth", F.row_number().over(within) - 1).join(offsets, ["length", "bucket"])
    places = spark.createDataFrame(plan(totals, capacity), "length long, low long, high long, first long, offset long")
    nth = F.col("before") + F.col("nth")
    fits = (ranked["length"] == places["length"]) & (nth >= F.col("low")) & (nth < F.col("high"))
    return ranked.join(F.broadcast(places), fits).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32", (F.col("first") + nth - F.col("low")).alias("sequence_id"), "offset")
