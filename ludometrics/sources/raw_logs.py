"""Loading raw logs: conform to the fixed schema and write compressed Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludometrics.sources.folders import FolderTable


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly the schema's columns, in its order and types; missing columns fail."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_raw(spark: SparkSession, df: DataFrame, path: str, schema: StructType, mode: str = "replace",
              is_synthetic: bool | None = None) -> bool:
    """Write a raw log; ``mode`` is 'replace' or 'append'. Empty input writes nothing.

    ``is_synthetic`` stamps the provenance flag on every row when given (for
    logs produced by a generator); by default values pass through unchanged.
    Returns whether anything was written. Rows are neither filtered nor
    deduplicated.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    if is_synthetic is not None:
        df = df.withColumn("is_synthetic", F.lit(is_synthetic))
    rows = conform(df, schema)
    if rows.isEmpty():
        return False
    table = FolderTable(spark, path)
    if mode == "replace":
        table.replace(rows)
    else:
        table.append(rows)
    return True


def read_loaded(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a loaded raw log; none if nothing was ever loaded."""
    return FolderTable(spark, path).read(schema)
