"""Finding credentials in documents, weighed by who owns the places they appear in.

Patterns find candidates; how many distinct owners and repositories hold the
same value tells a sample copied from a manual (many owners) from a credential
that somebody may still use (one owner). Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludometrics.llm.common import saved
from ludometrics.operators.skew import skew_safe_join

#: Kinds in their order of output: pattern, group that holds the value, least length of that group.
PATTERNS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "owned": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
#: A value that more owners hold, or more repositories of one owner, is an example that people copy.
LIVE_OWNERS, LIVE_REPOSITORIES = 1, 2

HIT = "struct<start:int,kind:int,end:int,value:string>"


def located(text: Column, hits: Column, values: Column, pattern: str, kind: int) -> Column:
    """Each hit with its place: the text between hits, and the hits before it, add up to where it starts."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        hit = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(hit)).alias("found"))

    none = F.array().cast(f"array<{HIT}>")
    zipped = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.size(hits) > 0, F.aggregate(zipped, begin, step)["found"]).otherwise(none)


def at_least(length: int) -> Callable[[Column], Column]:
    return lambda x: F.length(x["value"]) >= length


def of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == kind


def candidates(docs: DataFrame) -> DataFrame:
    """``found``: every hit of every pattern in ``text``, by start and kind."""
    with_hits = docs
    for name, (pattern, group, _) in PATTERNS.items():
        with_hits = with_hits.withColumn(f"{name}_hits", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        if group:
            with_hits = with_hits.withColumn(f"{name}_values", F.regexp_extract_all("text", F.lit(pattern), F.lit(group)))
    found = []
    for kind, (name, (pattern, group, least)) in enumerate(PATTERNS.items()):
        hits = F.col(f"{name}_hits")
        spans = located(F.col("text"), hits, F.col(f"{name}_values") if group else hits, pattern, kind)
        found.append(F.filter(spans, at_least(least)))
    mixed = lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Z]") & x["value"].rlike("[a-z]")
    found[-1] = F.filter(found[-1], mixed)
    return with_hits.withColumn("found", F.array_sort(F.concat(*found)))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def find_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Spans of credentials per document, with the values' ownership across the corpus.

    ``repository`` and ``owner`` name columns of ``docs``; a null one counts as
    one unnamed repository or owner. Returns one row per row of ``docs``:
    ``doc_id``, ``text_hash`` (xxhash64 of the text), ``base`` (spans that the fixed patterns give), ``spans`` (those and
    unlabelled random-looking strings that only one owner has, in two repositories at
    most), ``n_live`` (hits held that narrowly) and ``n_copied`` (more widely). Null and empty texts have no spans.
    """
    named = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    found = saved(candidates(named).select("doc_id", F.xxhash64("text").alias("text_hash"), "repository", "owner", "found"))
    hits = found.where(F.size("found") > 0).select("doc_id", "text_hash", "repository", "owner", F.explode("found").alias("hit"))
    hits = hits.select("*", F.sha2("hit.value", 256).alias("value_hash"))
    places = hits.select("value_hash", "owner", "repository").distinct()
    spread = places.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    spread = spread.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    narrow = spread.where((F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)).select("value_hash")
    # One value may fill a large share of all hits.
    judged = skew_safe_join(hits.select("doc_id", "text_hash", "value_hash").distinct(), narrow, "value_hash")
    judged = judged.groupBy("doc_id", "text_hash").agg(F.collect_set("value_hash").alias("live"))
    judged = judged.toDF("its_doc", "its_hash", "live")
    same = F.col("doc_id").eqNullSafe(F.col("its_doc")) & (F.col("text_hash") == F.col("its_hash"))
    rows = found.join(judged, same, "left").withColumn("live", F.coalesce("live", F.array().cast("array<string>")))
    base = F.filter("found", lambda x: x["kind"] < len(BASE))
    is_live = lambda x: F.array_contains(F.col("live"), F.sha2(x["value"], 256))
    apart = lambda x: ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    rows = rows.withColumn("base", base)
    return rows.select(
        "doc_id", "text_hash", "base", F.filter("found", lambda x: (x["kind"] < len(BASE)) | (is_live(x) & apart(x))).alias("spans"),
        F.size(F.filter("found", is_live)).alias("n_live"), F.size(F.filter("found", lambda x: ~is_live(x))).alias("n_copied"))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with a mark in place of each span; spans come by start and may overlap."""

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
        added = F.when(x["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(x["end"], done["at"]).alias("at"), added.alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, begin, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
