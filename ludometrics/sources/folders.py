"""Tables stored as ordinary folders of files and replaced by renaming.

Any reader opens a table by its path. New files are first written completely to
``<parent>/_versions/<table>/<version>`` and then take the place of the old ones by
rename, so a write that stops part way leaves the table as it was. A swap that was
interrupted is finished before the next write. Replaced files move to the same
version folder and stay there for an operator to remove, except those that the same
``FolderTable`` wrote itself. A table has one writer at a time, on a file system that
renames folders.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Files:
    """The file system that a path lies on."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def folders(self, path: str) -> list[str]:
        """Names of the folders directly under ``path``, sorted."""
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(path)) if s.isDirectory())

    def names(self, path: str) -> list[str]:
        """Names of the files and folders directly under ``path``, sorted."""
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(path))) if self.exists(path) else []

    def create(self, path: str) -> None:
        """An empty new file."""
        self._fs.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


class FolderTable:
    """A table at ``path`` stored as Parquet (or JSON lines with ``fmt='json'``)."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.options = options or {}
        self.files = Files(spark, self.path)
        parent, _, name = self.path.rpartition("/")
        self.versions = f"{parent}/_versions/{name}"
        # What this object wrote: its schema, and the folders now in place.
        self._schema: StructType | None = None
        self._own: set[str] = set()

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The table's rows; none if it was never written and ``schema`` is given."""
        schema = schema or self._schema
        if schema is not None and not self.exists():
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.format(self.fmt).load(self.path)

    def recover(self) -> None:
        """Finish swaps that an earlier writer began."""
        for version in self.files.folders(self.versions):
            self._swap(f"{self.versions}/{version}")

    def replace(self, df: DataFrame, partition_by: str | None = None, sort_by: list[str] | None = None) -> None:
        """Make ``df`` the whole table."""
        self.recover()
        version = self._write(df, partition_by, sort_by)
        self.files.move(f"{version}/writing", f"{version}/table")
        self._swap(version)

    def append(self, df: DataFrame) -> None:
        """Add ``df``'s rows to the table (unpartitioned tables)."""
        self.recover()
        self._schema = df.schema
        df.write.mode("append").format(self.fmt).options(**self.options).save(self.path)

    def replace_partitions(self, df: DataFrame, column: str, values: list[str],
                           sort_by: list[str] | None = None) -> None:
        """Swap the partitions in ``values`` for ``df``'s rows, which lie in them; others keep their files.

        A value for which ``df`` has no rows loses its partition; a second run
        with the same input leaves the same rows.
        """
        self.recover()
        version = self._write(df, column, sort_by)
        self.files.move(f"{version}/writing", f"{version}/parts")
        fresh = self.files.folders(f"{version}/parts")
        for part in (f"{column}={v}" for v in values):
            if part not in fresh:
                self._set_aside(f"{self.path}/{part}", f"{version}/old/{part}")
        self._swap(version)

    def _write(self, df: DataFrame, partition_by: str | None, sort_by: list[str] | None) -> str:
        version = f"{self.versions}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._schema = df.schema
        writer = (df.sortWithinPartitions(*sort_by) if sort_by else df).write.format(self.fmt).options(**self.options)
        (writer.partitionBy(partition_by) if partition_by else writer).save(f"{version}/writing")
        return version

    def _swap(self, version: str) -> None:
        """Move a version's complete files into place; does nothing for versions that are done or incomplete."""
        found = self.files.folders(version)
        if "table" in found:
            self._set_aside(self.path, f"{version}/old")
            self._put(f"{version}/table", self.path)
        if "parts" in found:
            for part in self.files.folders(f"{version}/parts"):
                self._set_aside(f"{self.path}/{part}", f"{version}/old/{part}")
                self._put(f"{version}/parts/{part}", f"{self.path}/{part}")
            self.files.move(f"{version}/parts", f"{version}/done")

    def _put(self, fresh: str, place: str) -> None:
        self.files.move(fresh, place)
        self._own.add(place)

    def _set_aside(self, place: str, old: str) -> None:
        if not self.files.exists(place):
            return
        self.files.move(place, old)
        if place in self._own:
            self._own.discard(place)
            self.files.remove(old)
