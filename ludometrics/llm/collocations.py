"""Mining the phrases of each language, with stripes.

Each prefix of a phrase keys a stripe, a counter of the words that follow it.
Stripes of all documents merge elementwise. Phrases grow by a word at a time: a
longer one can only be frequent if both of its shorter parts are, so rare ones
are never counted. The stripes hold everything else that is asked for: the empty
prefix has the words and their total, and the entries that extend a phrase by a
word on either side tell whether it only ever occurs inside a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludometrics.llm.common import hash_filter, passing, respelled, saved, text_slices
from ludometrics.llm.quality import mixed, words_of

#: Signs that end a piece of text; phrases do not cross them.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Small letters for capitals, and spaces for ends of pieces.
PLAIN = np.array([32 if c in ENDS else c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: Text counted at once; entries that repeat inside it leave as one.
COUNT_BYTES = 8 << 20
#: Stripes of prefixes made of words with a thousandth of all occurrences are dealt out in parts by the next word.
HOT_SHARE, PARTS = 1000, 64
STRIPE = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("part", pa.int32()), ("next", pa.list_(pa.string())), ("times", pa.list_(pa.int64()))])
STRIPE_SCHEMA = "lang string, prefix string, part int, next array<string>, times array<long>"
#: Stands in the empty prefix's stripe for all of the language's words together.
TOTAL = ""


def pieced(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Words of all texts, the text of each, and the piece of each, which counts through all texts."""
    plain = respelled(texts, PLAIN)
    words, text = words_of(plain)
    raw = np.frombuffer(respelled(texts, np.arange(256, dtype=np.uint8)).buffers()[2], np.uint8)
    letter = ~np.isin(PLAIN, [9, 32])[raw]
    starts = np.append(True, ~letter[:-1])[: len(letter)]
    offsets = np.frombuffer(plain.buffers()[1], np.int32)[:-1]
    starts[offsets[offsets < len(starts)]] = True
    ends = np.cumsum(np.isin(np.arange(256), list(ENDS))[raw], dtype=np.int32)
    return words, text, ends[np.flatnonzero(starts & letter)]


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)


def phrase_hashes(phrases: DataFrame, size: int) -> DataFrame:
    """Hashes of phrases of ``size`` words, as the counting compares them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = word_hashes(pc.split_pattern(batch.column("phrase"), " ").flatten()).reshape(-1, size)
            yield pa.record_batch([pa.array(mixed(size, *words.T)[: len(words)].view(np.int64))], ["h"])

    return phrases.select("phrase").mapInArrow(cut, "h long")


def stripes(docs: DataFrame, size: int, frequent: np.ndarray | None, hot: np.ndarray) -> DataFrame:
    """Stripes of all prefixes of ``size - 1`` words whose phrases have two frequent parts, a row for each part of a slice's stripe."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, hot))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, hot = shared.value
        for batch in text_slices(batches, COUNT_BYTES):
            words, text, piece = pieced(batch.column("text"))
            names, word, langs = word_hashes(words.dictionary), np.asarray(words.indices).astype(np.int64), batch.column("lang").dictionary_encode()
            n = max(len(word) - size + 1, 0)
            whole = (text[:n] == text[size - 1 :][:n]) & (piece[:n] == piece[size - 1 :][:n])
            if frequent is not None and n:
                own = names[word]
                known = passing(frequent, mixed(size - 1, *(own[i : n + 1 + i] for i in range(size - 1))))
                whole &= known[:-1] & known[1:]
            at = np.flatnonzero(whole)
            if not len(at):
                continue
            stripe = np.asarray(langs.indices).astype(np.int64)[text[at]]
            for i in range(size - 1):
                stripe = np.unique(stripe * len(names) + word[at + i], return_inverse=True)[1]
            key, first, times = np.unique(stripe * len(names) + word[at + size - 1], return_index=True, return_counts=True)
            at, stripe, following = at[first], key // len(names), key % len(names)
            split = np.isin(names, hot)
            common = np.logical_and.reduce([split[word[at + i]] for i in range(size - 1)]) if size > 1 else np.ones(len(at), bool)
            part = np.where(common, (names[following] >> np.uint64(8)) % np.uint64(PARTS), np.uint64(0)).astype(np.int64)
            order = np.argsort(stripe * PARTS + part, kind="stable")
            key = (stripe * PARTS + part)[order]
            edges = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            head, offsets = at[order[edges]], pa.array(np.append(edges, len(order)).astype(np.int32))
            spelled = lambda codes: words.dictionary.take(pa.array(codes))
            prefix = pc.binary_join_element_wise(*(spelled(word[head + i]) for i in range(size - 1)), " ") if size > 1 else pa.array([""] * len(head), pa.string())
            lang = langs.dictionary.take(langs.indices.take(pa.array(text[head])))
            rows = [lang, prefix, pa.array(part[order[edges]], pa.int32()), pa.ListArray.from_arrays(offsets, spelled(following[order])), pa.ListArray.from_arrays(offsets, pa.array(times[order].astype(np.int64)))]
            yield from pa.Table.from_arrays(rows, schema=STRIPE).to_batches(max_chunksize=4096)
            if size == 1:
                total = np.bincount(np.asarray(langs.indices)[text], minlength=len(langs.dictionary))
                none = [""] * len(total)
                yield pa.record_batch([langs.dictionary, pa.array(none), pa.array([0] * len(total), pa.int32()), pa.array([[TOTAL]] * len(total), STRIPE.field("next").type), pa.array([[t] for t in total.tolist()], STRIPE.field("times").type)], schema=STRIPE)

    return docs.mapInArrow(count, STRIPE_SCHEMA)


def merged(parts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, f`` of every entry that adds up to ``least``; all parts of a stripe with the same next words meet in one task."""
    entries = parts.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.inline(F.arrays_zip("next", "times")))
    sums = entries.groupBy("lang", "prefix", "part", "next").agg(F.sum("times").alias("f")).where(F.col("f") >= least)
    return sums.select("lang", F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "f")


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """``lang, phrase, f`` of all phrases of 1, 2, ... words that occur ``least`` times; the first also has each language's ``TOTAL``."""
    found, frequent, hot = [], None, np.zeros(0, np.uint64)
    for size in range(1, longest + 1):
        found.append(saved(merged(stripes(docs, size, frequent, hot), least)))
        phrases = found[-1].where(F.col("phrase") != TOTAL)
        if size == 1:
            total = found[0].where(F.col("phrase") == TOTAL).agg(F.sum("f")).first()[0] or 0
            common = phrases.where(F.col("f") * HOT_SHARE >= total).select("phrase").distinct()  # HOT_SHARE words at most
            hot = word_hashes(pa.array([r[0] for r in common.collect()], pa.string()))
        frequent = hash_filter(phrase_hashes(phrases, size)) if size < longest else None
    return found


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, inside: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of each ``lang``.

    A phrase that occurs ``least`` times or more is scored at the cut where its two
    parts explain it best: ``floor(1000 * a * n / (l * r))`` from its own count, all
    words of the language, and the counts of the parts. Phrases drop out if a longer
    one that holds them has ``inside`` percent of their count. Returns ``lang, rank,
    phrase, a, l, r, n, score``, the first ``top`` of each language by score, count
    and phrase. A missing language is ``und``; null texts are empty; repeated rows
    count as often as they stand; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, *phrases = frequent_phrases(docs, longest, least)
    known = reduce(DataFrame.union, phrases, words.where(F.col("phrase") != TOTAL))
    found = reduce(DataFrame.union, phrases).withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    shorter = F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))
    longer = found.select("lang", F.explode(shorter).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = found.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("f"), F.lit(True)))
    cuts = free.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    cuts = cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "tail", "r"), ["lang", "tail"])
    cuts = cuts.join(words.where(F.col("phrase") == TOTAL).select("lang", F.col("f").alias("n")), "lang")
    big = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    cuts = cuts.withColumn("score", F.expr(f"CAST(1000 * {big('a')} AS DECIMAL(19, 0)) * {big('n')} div ({big('l')} * {big('r')})"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
