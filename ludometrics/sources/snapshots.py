"""Snapshots of marts and raw logs for ad-hoc analysis, and named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludometrics.sources.folders import FolderTable


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Copy each table to ``<dest>/<name>``, replacing older copies; rows written per name."""
    counts = []
    for name, df in tables.items():
        table = FolderTable(spark, f"{dest.rstrip('/')}/{name}")
        table.replace(df)
        counts.append((name, table.read().count()))
    return spark.createDataFrame(counts, "snapshot_name string, row_count bigint")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables by name for ad-hoc SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
