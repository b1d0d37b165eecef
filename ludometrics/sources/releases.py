"""Sets of tables that go live together.

A release is a folder of complete tables. Creating one empty file, named after the
release, in ``<root>/_live`` makes it the live one: file systems create a file whole
or not at all, so a reader sees either all tables of the old release or all of the
new one, and never waits. Readers that began on an older release keep their files.
One writer publishes at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ludometrics.sources.folders import Files


class Releases:
    """Releases under ``root``. Of those that this object published, it keeps the last two and removes older ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, self.root)
        self._own: list[tuple[str, str]] = []

    def new(self) -> str:
        """A folder for the next release; nobody reads it until it is published."""
        return f"{self.root}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def publish(self, folder: str) -> None:
        """Make a finished release live."""
        mark = f"{self.root}/_live/{time.time_ns():020d}.{folder.rpartition('/')[2]}"
        self.files.create(mark)
        self._own.append((mark, folder))
        while len(self._own) > 2:
            for path in self._own.pop(0):
                self.files.remove(path)

    def live(self) -> str | None:
        """The folder of the live release, or None before the first."""
        marks = self.files.names(f"{self.root}/_live")
        return f"{self.root}/{marks[-1].partition('.')[2]}" if marks else None

    def read(self, table: str) -> DataFrame:
        """A table of the live release. Read several tables from one ``live()`` folder to get them from the same run."""
        folder = self.live()
        if folder is None:
            raise FileNotFoundError(f"nothing is published under {self.root}")
        return self.spark.read.parquet(f"{folder}/{table}")
