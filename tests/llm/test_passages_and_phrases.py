"""Benchmark windows, phrases and periodic runs against plain versions, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ludometrics.llm import collocations, decontamination, runs

DOCS = "doc_id long, text string, lang string, n_words string, item_id string"
rng = random.Random(11)
WORDS = [*"abcdefgh", "né", "中", "x1"]


def text(n, words=WORDS):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: null, empty and blank texts, repeats, a null id, one id on two texts, a long text, columns with clashing names."""
    texts = [None, "", " \t\n", "a", "A b", text(9), text(12), *(text(60) for _ in range(12)), "c. D,e!f?g;h:i\vj\fk", text(5000, WORDS[:3]), "a b a b a b a b a b", "z " * 7]
    own = [(i, t, [None, "en", "fr"][i % 3], "clash", "clash") for i, t in enumerate(texts)]
    return [*own, own[8], own[8], (None, text(30), "en", None, None), (7, text(30), "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def small(s):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s or "")


@pytest.mark.parametrize("size", [2, 5, 10])
def test_items_are_found_where_their_words_stand(spark, docs, rows, size):
    words = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(s))
    items = [(1, text(4)), (2, " ".join(words(rows[9][1])[20:33])), (2, "A"), (3, None), (4, "?!"), (None, text(3)), (5, text(size)), (5, text(size))]
    want = []
    for doc, own, *_ in rows:
        found, hit, ids = words(own), set(), set()
        for item, wanted in ((i, words(t)) for i, t in items):
            n = min(size, len(wanted))
            for k in range(len(wanted) - n + 1 if n else 0):
                for at in range(len(found) - n + 1):
                    if found[at : at + n] == wanted[k : k + n]:
                        hit.update(range(at, at + n))
                        ids |= {item} - {None}
        want.append((doc, len(found), len(hit), tuple(sorted(ids))))
    got = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), size).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in got) == Counter(want)


def test_items_and_documents_may_be_missing(spark, docs, rows):
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r["n_hit"] for r in decontamination.find_items(docs, none).collect()] == [0] * len(rows)
    assert decontamination.find_items(docs.limit(0), none.union(spark.createDataFrame([("i", "a b")], none.schema))).count() == 0


@pytest.mark.parametrize(("least", "inside"), [(3, 100), (20, 60)])
def test_phrases_match_counts_of_all_phrases(docs, rows, least, inside):
    count, total = Counter(), Counter()
    for _, own, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small(own)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[k : k + n])) for n in range(1, 6) for k in range(len(words) - n + 1))
    found = {k: a for k, a in count.items() if a >= least and len(k[1]) > 1}
    dropped = {(lang, p[i:j]) for (lang, p), a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= inside * count[lang, p[i:j]]}
    strongest = defaultdict(list)
    for (lang, p), a in found.items():
        if (lang, p) not in dropped:
            score, _, head, tail = min((1000 * a * total[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k, count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p)))
            strongest[lang].append((-score, -a, " ".join(p).encode(), head, tail))
    want = [(lang, n + 1, p.decode(), -a, head, tail, total[lang], -score) for lang, own in strongest.items() for n, (score, a, p, head, tail) in enumerate(sorted(own)[:50])]
    assert len(want) > 40
    assert Counter(map(tuple, collocations.collocations(docs, 5, least, inside, top=50).collect())) == Counter(want)


def test_scores_of_large_counts_are_exact(spark, monkeypatch):
    # Counts too large for small rows are made up for the test.
    a, head, tail, n = 3_000_000_000_019, 3_000_000_000_021, 3_000_000_000_037, 90_000_000_000_001
    words = spark.createDataFrame([("en", "", n), ("en", "a", head), ("en", "b", tail)], "lang string, phrase string, f long")
    pair = spark.createDataFrame([("en", "a b", a)], words.schema)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: [words, pair])
    assert [r["score"] for r in collocations.collocations(spark.createDataFrame([], DOCS)).collect()] == [1000 * a * n // (head * tail)]


def test_no_documents_have_no_phrases(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_lyndon_lengths_match_their_definition():
    for _ in range(400):
        s = [rng.randint(1, 3) for _ in range(rng.randint(0, 14))]
        longest = [max(j - i for j in range(i + 1, len(s) + 1) if all(s[i:j] < s[k:j] for k in range(i + 1, j))) for i in range(len(s))]
        assert runs.lyndon_lengths(s) == longest


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = "".join("=" if a == b else "." for a, b in zip(words, words[q:]))
        for m in re.finditer("=+", same):
            start, length = m.start(), len(m[0]) + q
            shorter = any(words[start : start + length - r] == words[start + r : start + length] for r in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                found.append((start, length, q))
    return sorted(found)


def test_runs_match_a_comparison_at_every_distance(spark, docs, rows):
    repeated = [(i, " ".join(text(rng.randint(1, 4)) + (" " + text(rng.randint(1, 3))) * rng.randint(1, 9) for _ in range(6)), None, None, None) for i in range(100, 250)]
    want = []
    for doc, own, *_ in (everything := [*rows, *repeated]):
        words = re.findall(r"[^\x20\x09-\x0D]+", own or "")
        found = plain_runs(words) if len(words) < 1000 else None
        gone = {k for start, length, q in found or [] for k in range(start + q, start + length)}
        want.append((doc, len(words), found and tuple(found), found is not None and " ".join(w for k, w in enumerate(words) if k not in gone)))
    long = {r[1] for r in want if r[2] is None}
    got = []
    for r in runs.periodic_runs(spark.createDataFrame(everything, DOCS)).collect():
        own = [tuple(x) for x in r["runs"]]
        got.append((r["doc_id"], r["n_words"], None, False) if r["n_words"] in long else (r["doc_id"], r["n_words"], own and tuple(own), r["collapsed"]))
    assert Counter(map(repr, got)) == Counter(map(repr, want))
    assert sum(bool(r[2]) for r in want) > 50


def test_a_long_period_is_found_in_a_long_text(spark):
    text = " ".join([*map(str, range(500)), *(str(k % 3000) for k in range(14_000))])
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = runs.periodic_runs(frame).first()
    assert [tuple(r) for r in row["runs"]] == [(500, 14_000, 3000)]
    assert row["collapsed"] == " ".join(text.split()[:3500])
    assert runs.periodic_runs(frame.limit(0)).count() == 0


def test_runs_do_not_cross_texts():
    word, owner = np.array([1, 2] * 12), np.repeat([0, 1, 2], 8)
    assert runs.text_runs(word, owner) == [(0, 8, 2), (8, 8, 2), (16, 8, 2)]
