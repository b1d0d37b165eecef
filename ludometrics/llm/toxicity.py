"""Toxicity scores of texts whose wording may be disguised.

Spellings such as digits for letters, stretched letters, marks or spaces between
letters are treated as a noisy channel. A character model of the corpus decides,
by Viterbi search over the letters that each sign may stand for, which word was
meant. The restored words are then scored with weights learned from labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludometrics.llm.common import batch_of, saved, text_slices
from ludometrics.llm.quality import fit_odds, id_and_text, labelled_sample, unique_pairs, words_of

#: Labelled documents that the weights are fitted on, at most.
SAMPLE = 16_000
#: Labelled documents that must hold a word or a word part before the model goes by it.
SEEN_IN = 3
#: Letters that a sign may stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: What may stand between letters without a meaning.
FILLERS = "*.-_~'`,:;/\\#^=" + '"'
#: Signs that may stand for a letter or for nothing.
OPTIONAL = "!|+("
#: Marks around a word that neither belong to it nor disguise a letter.
AROUND = ".,;:?\"')[]{}*&%#-_"
EDGE = "\x02"
#: Cost, in natural log, of reading a repeated letter once, of dropping a filler, and of dropping a space.
REPEAT_COST, FILLER_COST, SPACE_COST = 0.7, 0.1, 1.0
#: Single signs on each side of a spelled-out word that are read with it, as context. Each such word of a run has its own.
BESIDE = 8
#: Readings that a process remembers.
REMEMBERED = 200_000


class CharacterModel:
    """Probabilities of a character after the two before it, smoothed with shorter contexts."""

    def __init__(self, trigrams: dict[str, int], words: dict[str, int]):
        """``trigrams`` come from words with two edges before and one after them; ``words`` are common ones with their counts."""
        self.words, self.total = words, sum(words.values())
        self.counts: list[Counter] = [Counter(), Counter(), Counter()]
        self.totals: list[Counter] = [Counter(), Counter(), Counter()]
        for gram, times in trigrams.items():
            for n in range(3):
                self.counts[n][gram[2 - n :]] += times
                self.totals[n][gram[2 - n : 2]] += times
        self.known: dict[str, float] = {}

    def log(self, context: str, c: str) -> float:
        gram = context + c
        if gram not in self.known:
            p = 1e-4
            for n in range(3):
                p = (self.counts[n][gram[2 - n :]] + 2 * p) / (self.totals[n][context[2 - n :]] + 2)
            self.known[gram] = float(np.log(p))
        return self.known[gram]

    def restore(self, word: str) -> tuple[float, str]:
        """The likeliest word behind a disguised one, with its log probability."""
        best = {EDGE * 2: (0.0, "")}
        for sign in word + EDGE:
            step: dict[str, tuple[float, str]] = {}

            def offer(context: str, score: float, text: str) -> None:
                if context not in step or step[context][0] < score:
                    step[context] = score, text

            for context, (score, text) in best.items():
                for c in DISGUISES.get(sign, sign if sign not in FILLERS else ""):
                    offer(context[1] + c, score + self.log(context, c), text + c)
                    if c == context[1] and c != EDGE:
                        offer(context, score - REPEAT_COST, text)
                if sign in FILLERS or sign in OPTIONAL:
                    offer(context, score - FILLER_COST - 3.0 * (sign not in FILLERS), text)
            best = step
        score, text = max(best.values())
        return score, text.rstrip(EDGE)

    def split(self, pieces: list[str]) -> list[str]:
        """The likeliest words behind neighbouring pieces; each space between them is kept or dropped."""
        best: list[tuple[float, list[str]]] = [(0.0, [])]
        for stop in range(1, len(pieces) + 1):
            ends = []
            for start in range(stop):
                score, word = self.restore("".join(pieces[start:stop]))
                if word in self.words:
                    score = max(score, float(np.log(self.words[word] / self.total)))
                ends.append((best[start][0] + score - SPACE_COST * (stop - start - 1), [*best[start][1], word]))
            best.append(max(ends))
        return best[-1][1]


def word_parts(words: list[str]) -> tuple[np.ndarray, list[str]]:
    """The whole word and its first 4 to 6 letters (stems outlive endings), with the word's position."""
    at, parts = [], []
    for i, word in enumerate(words):
        own = [f"{word}$"] + [word[:n] for n in (4, 5, 6) if len(word) >= n]
        parts += own
        at += [i] * len(own)
    return np.array(at, np.int64), parts


def bare(words: pa.Array) -> list[str]:
    """Words without outer marks."""
    return pc.utf8_trim(words, characters=".,;:!?\"'()[]{}*&%$#-_|").to_pylist()


class Prospects:
    """Tells which words have a reading that holds weight, so that only these need the search for the likeliest one.

    A state is the set of beginnings of weighted parts that the signs so far may
    stand for; ``HIT`` in it means that a whole part has been read.
    """

    HIT = "$"

    def __init__(self, parts: Iterable[str]):
        self.whole = {p[:-1] for p in parts if p.endswith("$")}
        self.stems = {p for p in parts if not p.endswith("$")}
        self.open = {p[:n] for p in self.whole | self.stems for n in range(1, len(p) + 1)}
        self.longest = max(map(len, self.open), default=0)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.ids: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.id_of(frozenset())

    def id_of(self, state: frozenset) -> int:
        """A number for each state; 0 leads nowhere."""
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
        return self.ids[state]

    def step(self, state: frozenset, sign: str) -> frozenset:
        if (state, sign) not in self.steps:
            new = state & {self.HIT}
            for start in state - {self.HIT}:
                readings = DISGUISES.get(sign, sign if sign not in FILLERS else "")
                new |= {start + c for c in readings if start + c in self.open}
                if sign in FILLERS or sign in OPTIONAL or start[-1:] in tuple(readings):
                    new |= {start}
            self.steps[state, sign] = new | {self.HIT} if new & self.stems else new
        return self.steps[state, sign]

    def after(self, state: frozenset, word: str) -> frozenset:
        for sign in word:
            state = self.step(state, sign)
            if not state:
                break
        return state

    def hit(self, state: frozenset) -> bool:
        return self.HIT in state or not self.whole.isdisjoint(state)

    def spelled(self, words: list[str], word: np.ndarray, text: np.ndarray, first: list[frozenset]) -> set[tuple[int, int]]:
        """First and last position of neighbouring words that may be one weighted word with spaces in it."""
        at = np.arange(len(word))
        state = np.array([self.id_of(s - {self.HIT}) for s in first] + [0])[word]
        found: set[tuple[int, int]] = set()
        for n in range(1, 2 * self.longest):
            go = (state > 0) & (at + n < len(word))
            at, state = at[go], state[go]
            same = text[at + n] == text[at]
            at, state = at[same], state[same]
            if not len(at):
                break
            pairs, code = np.unique(state * len(words) + word[at + n], return_inverse=True)
            new = [self.after(self.states[p // len(words)], words[p % len(words)]) for p in pairs.tolist()]
            hits = np.array([self.hit(s) for s in new])[code]
            found.update(zip(at[hits].tolist(), (at[hits] + n).tolist()))
            state = np.array([self.id_of(s - {self.HIT}) for s in new])[code]
        return found


class ToxicityModel:
    """Judges a text by its most telling word, so that long texts do not add up chance evidence."""

    def __init__(self, characters: CharacterModel, weights: dict[str, float], odds: tuple[float, float]):
        self.characters, self.weights, self.odds = characters, weights, odds
        self.prospects = Prospects(weights)
        self.known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        return max(self.weights.get(f"{word}$", 0.0), *(self.weights.get(word[:n], 0.0) for n in (4, 5, 6)))

    def restored_weight(self, words: str) -> float:
        """Weight of the most telling word in the likeliest reading."""
        if words not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[words] = max((self.weight(w.strip(AROUND)) for w in self.characters.split(words.split())), default=0.0)
        return self.known[words]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        words, text = words_of(pc.utf8_lower(texts))
        value = np.array([self.weight(w) for w in bare(words.dictionary)] + [0.0])
        signs = pc.utf8_trim(words.dictionary, characters=AROUND).to_pylist()
        lettered = np.asarray(pc.match_substring_regex(words.dictionary, r"\p{L}"))
        states = [self.prospects.after(frozenset([""]), w) for w in signs]
        for i, state in enumerate(states):
            if lettered[i] and self.prospects.hit(state):
                value[i] = max(value[i], self.restored_weight(signs[i]))
        word = np.asarray(words.indices).astype(np.int64)
        strongest = np.zeros(len(texts))
        np.maximum.at(strongest, text, value[word])
        # Marks alone say nothing between letters, and of a longer run of one word two are enough.
        held = np.array([bool(w.strip(FILLERS)) for w in signs] + [False])[word]
        word, text = word[held], text[held]
        again = np.append([False, False], (word[2:] == word[1:-1]) & (word[2:] == word[:-2]) & (text[2:] == text[:-2]))[: len(word)]
        word, text = word[~again], text[~again]
        short = np.array([len(w) == 1 for w in signs] + [False])
        for low, high in self.prospects.spelled(signs, word, text, states):
            row = text[low]
            if not lettered[word[low : high + 1]].any():
                continue
            start, stop = low, high + 1
            while start > max(low - BESIDE, 0) and text[start - 1] == row and short[word[start - 1]]:
                start -= 1
            while stop < min(high + 1 + BESIDE, len(word)) and text[stop] == row and short[word[stop]]:
                stop += 1
            strongest[row] = max(strongest[row], self.restored_weight(" ".join(signs[w] for w in word[start:stop])))
        return strongest

    def score(self, texts: pa.Array) -> np.ndarray:
        slope, constant = self.odds
        return 1 / (1 + np.exp(-np.clip(slope * self.evidence(texts) + constant, -30, 30)))


def trigrams_of(words: list[str], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character trigrams of words that occur ``times`` often, edges included, as numbers of 21 bits a character, and their counts."""
    sizes = np.array([len(w) + 3 for w in words], np.int64)
    signs = np.frombuffer("".join(f"{EDGE}{EDGE}{w}{EDGE}" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    grams = signs[:-2] << 42 | signs[1:-1] << 21 | signs[2:]
    inside = np.ones(len(signs), bool)
    ends = np.cumsum(sizes)
    inside[ends - 1] = inside[ends - 2] = False  # these would reach into the next word
    found, code = np.unique(grams[inside[:-2]], return_inverse=True)
    return found, np.bincount(code, np.repeat(times, sizes - 2), len(found)).astype(np.int64)


def corpus_trigrams(docs: DataFrame) -> dict[str, int]:
    """Character trigrams of every word in every text. There are as many as the alphabet allows, however large the corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("gram", pa.int64()), ("times", pa.int64())])
        for batch in text_slices(batches):
            words, _ = words_of(pc.utf8_lower(batch.column("text")))
            if len(words):
                grams, times = trigrams_of(bare(words.dictionary), np.bincount(np.asarray(words.indices), minlength=len(words.dictionary)))
                yield batch_of(schema, gram=grams, times=times)

    sums = id_and_text(docs).mapInArrow(counted, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")).toArrow()
    spelled = lambda gram: "".join(chr(gram >> bits & 0x1FFFFF) for bits in (42, 21, 0))
    return {spelled(gram): times for gram, times in zip(sums["gram"].to_pylist(), sums["times"].to_pylist())}


def telling_parts(sums: DataFrame, toxic: int, clean: int) -> DataFrame:
    """``part, weight``: log ratio of a part's share of toxic and of clean texts, where toxic ones have it clearly more often."""
    ratio = F.log((F.col("bad") + 0.1) / (toxic + 1) / ((F.col("good") + 0.5) / (clean + 1)))
    return sums.where(F.col("bad") >= SEEN_IN).select("part", ratio.alias("weight")).where("weight > 2.5")


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> ToxicityModel | None:
    """Fit on labelled rows of ``labels`` (``doc_id``, ``toxic``) where ``usable`` holds, ``sample`` at most; None without both labels."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.string()), ("bad", pa.int64()), ("good", pa.int64()), ("times", pa.int64())])
        for batch in text_slices(batches):
            words, text = words_of(pc.utf8_lower(batch.column("text")))
            toxic = np.asarray(batch.column("label")) == 1
            (rows, kinds), times = unique_pairs(text, np.asarray(words.indices).astype(np.int64))
            at, parts = word_parts(bare(words.dictionary))
            codes = pa.array(parts, pa.string()).dictionary_encode()
            code = np.asarray(codes.indices).astype(np.int64)
            order = np.argsort(kinds, kind="stable")
            first = np.searchsorted(kinds[order], [at, at + 1])
            count = first[1] - first[0]
            ends = np.cumsum(count)
            holder = rows[order][np.repeat(first[0] - ends + count, count) + np.arange(count.sum())].astype(np.int64)
            (holder, part), _ = unique_pairs(holder, np.repeat(code, count))
            n = len(codes.dictionary)
            bad, all_rows = np.bincount(part[toxic[holder]], minlength=n), np.bincount(part, minlength=n)
            total = np.bincount(code, np.bincount(kinds, times, len(words.dictionary))[at], n).astype(np.int64)
            yield batch_of(schema, part=codes.dictionary, bad=bad, good=all_rows - bad, times=total)

    rows = labelled_sample(docs, labels, "toxic", usable, sample)
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    sums = saved(rows.mapInArrow(counted, "part string, bad long, good long, times long").groupBy("part").agg(*[F.sum(c).alias(c) for c in ("bad", "good", "times")]))
    # Both lists are as long as the labelled sample makes them.
    weights = {r["part"]: r["weight"] for r in telling_parts(sums, sizes[1], sizes[0]).collect()}
    common = sums.where(F.col("part").endswith("$") & (F.col("bad") + F.col("good") >= SEEN_IN)).collect()
    characters = CharacterModel(corpus_trigrams(docs), {r["part"][:-1]: r["times"] for r in common})
    model = ToxicityModel(characters, weights, (1.0, 0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("label", pa.int32()), ("evidence", pa.float64())])
        for batch in text_slices(batches):
            yield batch_of(schema, label=batch.column("label"), evidence=shared.value.evidence(batch.column("text")))

    seen = rows.mapInArrow(judged, "label int, evidence double").toArrow()
    model.odds = fit_odds(np.asarray(seen["evidence"]), np.asarray(seen["label"]).astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more toxic) of every row; 0 without a model. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
        for batch in text_slices(batches):
            yield batch_of(schema, doc_id=batch.column("doc_id"), score=shared.value.score(batch.column("text")) if shared.value else np.zeros(len(batch)))

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")
