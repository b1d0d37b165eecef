"""Data-quality checks.

Each check yields one report row: ``table_name, check, observed, failed_rows,
passed``. Checks on the same table that only need row-level counts are
evaluated together in one aggregation over that table, then turned into
rows; key-uniqueness checks need their own aggregation by key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REPORT_COLUMNS = ["table_name", "check", "observed", "failed_rows", "passed"]


class QualityCheckFailed(RuntimeError):
    """Raised after a full report when at least one check failed."""


@dataclass(frozen=True)
class RowCheck:
    """A check computed from aggregates over one table's rows."""

    name: str
    kind: str  # "row_count", "failed" or "band"
    expr: Column | None = None
    lo: float | None = None
    hi: float | None = None


def row_count(lo: int | None = None, hi: int | None = None) -> RowCheck:
    """Non-empty table, or a row count within ``[lo, hi]`` when a band is given."""
    if lo is None and hi is None:
        return RowCheck("row_count_positive", "row_count")
    return RowCheck("row_count_between", "band", F.count(F.lit(1)), lo, hi)


def not_null(col: str) -> RowCheck:
    """No NULL in ``col`` (an empty string is a value)."""
    return RowCheck(f"not_null:{col}", "failed", F.col(col).isNull())


def accepted_values(col: str, values: list, name: str | None = None) -> RowCheck:
    """Non-NULL values of ``col`` come from ``values``; NULL never fails."""
    return RowCheck(name or f"accepted:{col}", "failed", F.col(col).isNotNull() & ~F.col(col).isin(values))


def failed_rows(name: str, condition: Column) -> RowCheck:
    """No row meets ``condition`` (a NULL condition is not a failure)."""
    return RowCheck(name, "failed", condition)


def run_row_checks(df: DataFrame, table: str, checks: list[RowCheck]) -> DataFrame:
    """Evaluate row checks on one table in a single aggregation."""
    aggs = []
    for i, c in enumerate(checks):
        if c.kind == "row_count":
            aggs.append(F.count(F.lit(1)).alias(f"c{i}"))
        elif c.kind == "failed":
            aggs.append(F.count_if(c.expr).alias(f"c{i}"))
        else:
            aggs.append(c.expr.alias(f"c{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(checks):
        v = F.col(f"c{i}")
        if c.kind == "row_count":
            rows.append(_row(table, c.name, v.cast("double"), F.lit(0), v > 0))
        elif c.kind == "failed":
            rows.append(_row(table, c.name, v.cast("double"), v, v == 0))
        else:
            inside = F.lit(True)
            if c.lo is not None:
                inside = inside & (v >= c.lo)
            if c.hi is not None:
                inside = inside & (v <= c.hi)
            inside = F.coalesce(inside, F.lit(True))
            rows.append(_row(table, c.name, v.cast("double"), F.when(inside, 0).otherwise(1), inside))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _row(table: str, name: str, observed: Column, failed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("check"),
        observed.cast("double").alias("observed"),
        failed.cast("long").alias("failed_rows"),
        passed.cast("boolean").alias("passed"),
    )


def unique(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Key values occurring on more than one row; NULL counts as a value."""
    dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    v = F.count(F.lit(1))
    return dup.agg(v.alias("v")).select(
        F.lit(table).alias("table_name"),
        F.lit("unique:" + ",".join(cols)).alias("check"),
        F.col("v").cast("double").alias("observed"),
        F.col("v").cast("long").alias("failed_rows"),
        (F.col("v") == 0).alias("passed"),
    )


def accepted_lookup(df: DataFrame, table: str, col: str, allowed: DataFrame, allowed_col: str,
                    key=lambda c: c, name: str | None = None) -> DataFrame:
    """Non-NULL values of ``col`` that are missing from a lookup column.

    ``key`` normalises both sides before comparing (e.g. rounding to cents).
    """
    look = allowed.select(key(F.col(allowed_col)).alias("_ok")).distinct()
    joined = df.select(key(F.col(col)).alias("_v")).join(look, F.col("_v") == F.col("_ok"), "left")
    v = F.count_if(F.col("_v").isNotNull() & F.col("_ok").isNull())
    return joined.agg(v.alias("v")).select(
        F.lit(table).alias("table_name"),
        F.lit(name or f"accepted:{col}").alias("check"),
        F.col("v").cast("double").alias("observed"),
        F.col("v").cast("long").alias("failed_rows"),
        (F.col("v") == 0).alias("passed"),
    )


def metric_between(metric: DataFrame, value_col: str, table: str, name: str, lo: float, hi: float) -> DataFrame:
    """A one-row metric within ``[lo, hi]``; a NULL metric does not fail."""
    v = F.col(value_col)
    outside = F.coalesce((v < lo) | (v > hi), F.lit(False))
    return metric.select(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("check"),
        v.cast("double").alias("observed"),
        F.when(outside, 1).otherwise(0).cast("long").alias("failed_rows"),
        (~outside).alias("passed"),
    )


def date_coverage(df: DataFrame, table: str, col: str, starts_by: dt.date, ends_from: dt.date) -> DataFrame:
    """The data starts on or before ``starts_by`` and ends on or after ``ends_from``."""
    one = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    start_ok = F.coalesce(F.col("lo") <= F.lit(starts_by), F.lit(True))
    end_ok = F.coalesce(F.col("hi") >= F.lit(ends_from), F.lit(True))
    rows = F.array(
        _row(table, "starts_by", F.unix_date("lo"), F.when(start_ok, 0).otherwise(1), start_ok),
        _row(table, "ends_from", F.unix_date("hi"), F.when(end_ok, 0).otherwise(1), end_ok),
    )
    return one.select(F.explode(rows).alias("r")).select("r.*")


def union_reports(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_passed(report: DataFrame) -> DataFrame:
    """Raise after the whole report is known when any check failed."""
    failed = report.where(~F.col("passed")).select("table_name", "check").collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.check}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} check(s) failed: {names}")
    return report


def column_tests(df: DataFrame, table: str, not_null_cols: list[str], unique_cols: list[str] | None = None,
                 accepted: dict[str, list[str]] | None = None) -> DataFrame:
    """Declared column tests of one table: ``table_name, test, column_name, failures, passed``."""
    aggs, specs = [], []
    for c in not_null_cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"t{len(specs)}"))
        specs.append(("not_null", c))
    for c, values in (accepted or {}).items():
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(values)).alias(f"t{len(specs)}"))
        specs.append(("accepted_values", c))
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(t).alias("test"), F.lit(c).alias("column_name"),
                 F.col(f"t{i}").cast("long").alias("failures"), (F.col(f"t{i}") == 0).alias("passed"))
        for i, (t, c) in enumerate(specs)
    ]
    out = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    for c in unique_cols or []:
        dup = df.groupBy(c).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("v"))
        out = out.unionByName(dup.select(
            F.lit(table).alias("table_name"), F.lit("unique").alias("test"), F.lit(c).alias("column_name"),
            F.col("v").cast("long").alias("failures"), (F.col("v") == 0).alias("passed"),
        ))
    return out


def check_result(result: DataFrame, query: str, row_count_exact: int | None = None, row_count_min: int | None = None,
                 row_count_max: int | None = None, column: str | None = None, approx: float | None = None,
                 tolerance: float = 0.001, label_column: str | None = None, labels: list[str] | None = None,
                 column_count: int | None = None) -> DataFrame:
    """Compare a query result with its expectation, one row per criterion.

    Criteria: exact / minimum / maximum row count, one scalar within an
    absolute tolerance (the result must have one row), required labels in a
    label column, and the number of columns. Output columns: ``query, check,
    expected, observed, passed``.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if column is not None:
        aggs.append(F.max(F.col(column).cast("double")).alias("v"))
    if label_column is not None and labels:
        aggs.append(F.collect_set(F.when(F.col(label_column).isin(labels), F.col(label_column))).alias("seen"))
    one = result.agg(*aggs)
    n = F.col("n")
    rows = []

    def add(name: str, expected: str, observed: Column, passed: Column):
        rows.append(F.struct(F.lit(query).alias("query"), F.lit(name).alias("check"), F.lit(expected).alias("expected"),
                             observed.cast("string").alias("observed"), F.coalesce(passed, F.lit(False)).alias("passed")))

    if row_count_exact is not None:
        add("row_count_exact", str(row_count_exact), n, n == row_count_exact)
    if row_count_min is not None:
        add("row_count_min", str(row_count_min), n, n >= row_count_min)
    if row_count_max is not None:
        add("row_count_max", str(row_count_max), n, n <= row_count_max)
    if column is not None and approx is not None:
        add(f"approx:{column}", f"{approx} +/- {tolerance}", F.col("v"),
            (n == 1) & (F.abs(F.col("v") - F.lit(approx)) <= tolerance))
    if label_column is not None and labels:
        missing = F.array_except(F.array(*[F.lit(x) for x in labels]), F.col("seen"))
        add(f"labels:{label_column}", ",".join(labels), F.array_join(F.array_sort(F.col("seen")), ","),
            F.size(missing) == 0)
    if column_count is not None:
        k = len(result.columns)
        add("column_count", str(column_count), F.lit(k), F.lit(k == column_count))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def relationships(child: DataFrame, parent: DataFrame, key: str, table: str,
                  parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (orphans), as a check row."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias(key)).distinct()
    orphans = child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")
    v = F.count(F.lit(1))
    return orphans.agg(v.alias("v")).select(
        F.lit(table).alias("table_name"),
        F.lit(f"relationships:{key}").alias("check"),
        F.col("v").cast("double").alias("observed"),
        F.col("v").cast("long").alias("failed_rows"),
        (F.col("v") == 0).alias("passed"),
    )
