"""Periodic runs in texts: the same words over and over.

Every run has a Lyndon root, a smallest rotation of its period, which is also the
longest Lyndon word that starts there under one of the two orders of the alphabet.
The first phase of a suffix sorter that works by grouping gives the lengths of all
these words directly; roots that repeat are then extended to both sides as far as
the text agrees with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ludometrics.llm.common import batch_of, id_and_text, text_slices
from ludometrics.llm.quality import mixed, words_of

#: A run repeats its period this often at least, and has at least so many words.
TIMES, LEAST = 4, 6
#: Words of a gram. Inside a run every gram comes again, so a gram that its text holds once ends all runs.
GRAM = 4


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes lie in groups that share a beginning. Groups are taken from the
    greatest down. Each suffix of a group hands the group's beginning to the
    nearest suffix on its left that lies in a lower group, and suffixes that got
    the same leave their group together for a new one right above it.
    """
    n = len(symbols)
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))  # neighbours not taken yet; positions count from 1
    group, lengths = [0] * (n + 1), [0] * (n + 1)
    order = {s: g for g, s in enumerate(sorted(set(symbols)), 1)}
    members: list[list[int]] = [[] for _ in range(len(order) + 1)]
    for i, s in enumerate(symbols, 1):
        group[i] = g = order[s]
        members[g].append(i)
    size = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    top = len(order)
    above[top] = 0
    while top > 0:
        own, handed, last = size[top], [], 0
        for i in members[top]:
            if group[i] != top:
                continue
            lengths[i] = own
            j, k = left[i], right[i]
            right[j], left[k] = k, j
            if j == last:
                if j:
                    handed[-1][1] += 1
            elif j:
                handed.append([j, 1])
            last = j
        members[top] = []
        fresh: dict[tuple[int, int], list[int]] = {}
        for j, times in handed:
            fresh.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(fresh, reverse=True) if len(fresh) > 1 else fresh:
            new, over = len(size), above[old]
            moved = fresh[times, old]
            for j in moved:
                group[j] = new
            members.append(moved)
            size.append(size[old] + times * own)
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
        top = below[top]
    return lengths[1:]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many first entries two arrays have in common."""
    done, step, n = 0, 16, min(len(a), len(b))
    while done < n:
        apart = a[done : min(done + step, n)] != b[done : min(done + step, n)]
        if apart.any():
            return done + int(apart.argmax())
        done, step = done + step, 2 * step
    return n


def runs_of(symbols: np.ndarray, breaks: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs between ``breaks``, the positions that end runs."""
    found = set()
    apart = symbols.astype(np.int64)
    apart[breaks] = -1 - np.arange(len(breaks))
    for order in (symbols + 1, symbols.max(initial=0) + 1 - symbols):
        order[breaks] = 0
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        at = np.arange(len(period))
        inside = at + 2 * period < len(period)
        root = at[inside][(period[(at + period)[inside]] == period[inside]) & (period[(at + 2 * period)[inside]] == period[inside])]
        before = root - period[root]
        for i in root[(before < 0) | (period[np.maximum(before, 0)] != period[root])].tolist():
            p = int(period[i])
            start = i - agreement(apart[:i][::-1], apart[: i + p][::-1])
            length = i + p + agreement(apart[i:], apart[i + p :]) - start
            if length >= max(LEAST, TIMES * p):
                found.add((start, length, p))
    return sorted(found)


def text_runs(word: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs in the words of several texts; ``start`` counts through all of them."""
    n = max(len(word) - GRAM + 1, 0)
    gram = mixed(text[:n], *(word[i : n + i] for i in range(GRAM)))
    values, code, times = np.unique(gram, return_inverse=True, return_counts=True)
    again = (times[code] > 1) & (text[:n] == text[GRAM - 1 :][:n]) if n else np.zeros(0, bool)
    edge = np.diff(again.astype(np.int8), prepend=0, append=0)
    first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + GRAM - 1
    held = end - first >= LEAST
    first, end = first[held], end[held]
    if not len(first):
        return []
    length = end - first + 1  # a break stands after each stretch
    after = np.cumsum(length)
    place = np.arange(after[-1]) - np.repeat(after - length - first, length)
    symbols = word[np.minimum(place, len(word) - 1)].astype(np.int64)
    return [(int(place[s]), length, p) for s, length, p in runs_of(symbols, after - 1)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text, and the text with each run cut back to one period.

    A run is a stretch of words in which those a period apart are identical, that
    no neighbour extends, with at least ``TIMES`` periods and ``LEAST`` words.
    Returns a row per row of ``docs``: ``doc_id, n_words, runs`` (``start, length,
    period`` in words, by start and period) and ``collapsed`` (the words left, joined
    by one space). Words lie between ASCII spaces. Null texts count as empty: no words.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    arrow = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, text = words_of(batch.column("text"))
            first = np.searchsorted(text, np.arange(len(batch) + 1))
            runs: list[list[dict]] = [[] for _ in range(len(batch))]
            kept = np.ones(len(words), bool)
            for start, length, period in sorted(text_runs(np.asarray(words.indices).astype(np.int64), text)):
                row = int(text[start])
                runs[row].append({"start": start - int(first[row]), "length": length, "period": period})
                kept[start + period : start + length] = False
            left = np.concatenate([[0], np.cumsum(kept)])[first].astype(np.int32)
            lines = pa.ListArray.from_arrays(pa.array(left), words.dictionary.take(words.indices.filter(pa.array(kept))))
            yield batch_of(arrow, doc_id=batch.column("doc_id"), n_words=np.diff(first), runs=runs, collapsed=pc.binary_join(lines, " "))

    return id_and_text(docs).mapInArrow(find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
