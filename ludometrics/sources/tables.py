"""Typed access to the raw logs and lookups stored under one folder.

A dataset folder holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a directory of part files). Tables are read with their fixed
schema, lazily, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ludometrics.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed scan of one raw table."""
    return spark.read.schema(schema).parquet(path)


class LogTables:
    """The tables of one dataset folder, each read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_raw(self.spark, table_path(self.root, name), RAW_TABLES[name])

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def game_events(self) -> DataFrame:
        return self.read("game_events")

    @property
    def ad_events(self) -> DataFrame:
        return self.read("ad_events")

    @property
    def iap_events(self) -> DataFrame:
        return self.read("iap_events")

    @property
    def export_receipts(self) -> DataFrame:
        return self.read("export_receipts")

    @property
    def country_tiers(self) -> DataFrame:
        return self.read("country_tiers")

    @property
    def rate_card(self) -> DataFrame:
        return self.read("rate_card")

    @property
    def products(self) -> DataFrame:
        return self.read("products")
