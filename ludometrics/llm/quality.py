"""A quality classifier: a linear hinge-loss model over n-gram indicators scaled by their class log-count ratios."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ludometrics.llm.common import batch_of, id_and_text, text_slices

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 16_000
DIMENSIONS = 1 << 20
#: Text whose features are built at once; they take about fifty times its size.
FEATURED = 2 << 20
#: Runs of letters and digits, and the sign that stands for them in a word's outline.
RUNS = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+": "a", r"\p{N}+": "0"}


def outlines(words: pa.Array) -> pa.Array:
    """Each word's outline: runs of capitals, small letters and digits shrink to A, a and 0; other marks stay."""
    for run, sign in RUNS.items():
        words = pc.replace_substring_regex(words, run, sign)
    return words


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII spaces as a dictionary array, and the text of each by position."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(np.asarray(split.offsets)))
    full = pc.not_equal(words, "")
    return words.filter(full).dictionary_encode(), text[np.asarray(full)]


def mixed(*parts: np.ndarray | int) -> np.ndarray:
    """One 64-bit hash from several numbers."""
    total = np.zeros(1, np.uint64)
    for part in parts:
        total = (total ^ np.asarray(part).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total = total ^ (total >> np.uint64(29))
    return total


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text as sorted (text, feature) pairs.

    There are n-grams of the words themselves (1 to 2, in lower case), which tell
    wording, and of word outlines (1 to 3), which tell form. A word that repeats one of the two
    before it has an outline of its own, and so has one seen earlier in the text.
    Each outline also counts by its share of the text, in powers of two.
    """
    words, text = words_of(texts)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = np.asarray(words.indices).astype(np.int64)
    shapes = outlines(words.dictionary).dictionary_encode()
    names = np.array([xxhash.xxh64_intdigest(s) for s in shapes.dictionary.to_pylist()], np.uint64)
    outline = names[np.asarray(shapes.indices)][word]
    same = lambda n: np.concatenate([np.zeros(min(n, len(word)), bool), (word[n:] == word[:-n]) & (text[n:] == text[:-n])])
    outline = np.where(same(1) | same(2), np.uint64(1), outline)
    wording = np.array([xxhash.xxh64_intdigest(w) for w in pc.utf8_lower(words.dictionary).to_pylist()], np.uint64)[word]
    found = []
    for kind, units, n in [(1, outline, 1), (2, outline, 2), (3, outline, 3), (11, wording, 1), (12, wording, 2)]:
        if len(word) >= n:
            whole = text[n - 1 :] == text[: len(text) - n + 1]
            grams = mixed(kind, *(units[i : len(units) - n + 1 + i] for i in range(n)))
            found.append((text[n - 1 :][whole], grams[whole]))
    count = np.bincount(text, minlength=len(texts))
    pairs, times = unique_pairs(text, outline)
    share = np.floor(np.log2(times / count[pairs[0].astype(np.int64)])).astype(np.int64)
    found.append((pairs[0].astype(np.int64), mixed(9, pairs[1], share + 64)))
    distinct = np.bincount(unique_pairs(text, word)[0][0].astype(np.int64), minlength=len(texts))
    held = np.flatnonzero(count)
    found.append((held, mixed(10, np.floor(8 * distinct[held] / count[held]), np.floor(np.log2(count[held]) / 2))))
    key = np.unique(np.concatenate([t.astype(np.int64) * DIMENSIONS + (g % np.uint64(DIMENSIONS)).astype(np.int64) for t, g in found]))
    return key // DIMENSIONS, key % DIMENSIONS


def unique_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    values, code = np.unique(b, return_inverse=True)
    key, times = np.unique(a.astype(np.int64) * len(values) + code, return_counts=True)
    return np.stack([(key // len(values)).astype(values.dtype), values[key % len(values)]]), times


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 0.1, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Weights that minimise the squared hinge loss, by dual coordinate descent; the last one is the constant's."""
    weights, alpha, constant = np.zeros(len(scale)), np.zeros(len(rows)), 0.0
    signs = 2.0 * labels - 1
    norm = np.array([np.sqrt((scale[r] ** 2).sum() + 1) for r in rows])
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            x = scale[rows[i]] / norm[i]
            slope = signs[i] * (weights[rows[i]] @ x + constant / norm[i]) - 1 + alpha[i] / (2 * cost)
            new = max(alpha[i] - slope / (1 + 1 / (2 * cost)), 0.0)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * x
                constant += (new - alpha[i]) * signs[i] / norm[i]
                alpha[i] = new
    return np.append(weights, constant)


def fit_odds(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and constant that turn a margin into the log odds of label 1: regularised Newton steps of bounded length."""
    x, theta = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * theta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        theta = theta - step * min(1.0, 1 / np.abs(step).max(initial=1e-9))
    return float(theta[0]), float(theta[1])


class QualityModel:
    """Scores texts from 0 to 1."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray):
        counts = np.ones((2, DIMENSIONS))
        for row, label in zip(rows, labels):
            counts[label, row] += 1
        ratio = np.log((counts[1] / counts[1].sum()) / (counts[0] / counts[0].sum()))
        third = np.arange(len(rows)) % 3 == 0  # kept apart for turning margins into odds
        self.scale = np.append(ratio, 1.0)
        self.weights = fit_hinge([r for r, t in zip(rows, third) if not t], labels[~third], ratio)
        self.odds = 1.0, 0.0
        margins = [self.margins(np.zeros(len(r), np.int64), r, 1)[0] for r, t in zip(rows, third) if t]
        self.odds = fit_odds(np.array(margins), labels[third])

    def margins(self, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        norm = np.sqrt(np.bincount(text, self.scale[feature] ** 2, n) + 1)
        return (np.bincount(text, self.scale[feature] * self.weights[feature], n) + self.weights[-1]) / norm

    def score(self, texts: pa.Array) -> np.ndarray:
        slope, constant = self.odds
        return 1 / (1 + np.exp(-np.clip(slope * self.margins(*indicators(texts), len(texts)) + constant, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and 0/1 ``label`` of at most ``limit`` labelled documents, those with the smallest hash of the id; an id counts once."""
    known = labels.where(usable & F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id")
    return rows.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on labelled rows of ``labels`` (``doc_id``, ``quality``) where ``usable`` holds, ``sample`` at most; None without both labels."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("label", pa.int32()), ("features", pa.binary())])
        for batch in text_slices(batches, FEATURED):
            text, feature = indicators(batch.column("text"))
            at = np.searchsorted(text, np.arange(len(batch) + 1))
            packed = [feature[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:])]
            yield batch_of(schema, doc_id=batch.column("doc_id"), label=batch.column("label"), features=packed)

    def fit(rows: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(rows["doc_id"]), kind="stable")
        truth = np.asarray(rows["label"]).astype(int)[order]
        if len(set(truth.tolist())) < 2:
            return pa.table({"model": pa.array([], pa.binary())})
        features = [np.frombuffer(b.as_buffer(), "<u4") for b in rows["features"]]  # these share the table's memory
        return pa.table({"model": pa.array([pickle.dumps(QualityModel([features[i] for i in order], truth))], pa.binary())})

    rows = labelled_sample(docs, labels, "quality", usable, sample).mapInArrow(featured, "doc_id long, label int, features binary")
    found = rows.groupBy().applyInArrow(fit, "model binary").toArrow()["model"]  # the driver gets the model, not the features
    return pickle.loads(found[0].as_buffer()) if len(found) else None


def quality_scores(docs: DataFrame, model: QualityModel | None, carried: list[str], least: float = 0.0) -> DataFrame:
    """The ``carried`` columns of ``docs`` and a ``score`` from 0 to 1 (higher: better) of each ``text``; 0.5 without a model.

    Rows that score below ``least`` stay out. Null texts count as empty. Rows
    pass through in small slices, so no task holds more than one of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, FEATURED):
            texts = pc.fill_null(batch.column("text"), "")
            scores = shared.value.score(texts) if shared.value else np.full(len(batch), 0.5)
            rows = pa.record_batch([*(batch.column(c) for c in carried), pa.array(scores)], [*carried, "score"])
            yield rows.filter(pa.array(scores >= least))

    schema = StructType([*(docs.schema[c] for c in carried), StructField("score", DoubleType())])
    return docs.select(*{*carried, "text"}).mapInArrow(score, schema)
