"""Export payload files: bounded JSON-lines batches instead of network calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludometrics.schemas import EXPORT_EVENT
from ludometrics.sources.folders import FolderTable


def write_event_batches(spark: SparkSession, events: DataFrame, path: str, batch_size: int = 100) -> DataFrame:
    """Write payloads as JSON lines, at most ``batch_size`` per file, and read them back.

    NULL properties are left out of the JSON objects. A rewrite replaces the
    folder, so it holds only files of the last write.
    """
    table = FolderTable(spark, path, fmt="json",
                        options={"maxRecordsPerFile": str(batch_size), "ignoreNullFields": "true"})
    table.replace(events)
    return table.read(EXPORT_EVENT)
