"""Helpers shared by the corpus operators: table access, checkpoints, Arrow text batches."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.sources.folders import Files

#: Text handled at once inside a task, so that a task's memory does not follow the size of its partition.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as long and ``text`` with null as the empty string; other columns go."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def saved(df: DataFrame) -> DataFrame:
    """The rows, computed once and written to the session's shared checkpoint folder, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if not folder and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    path = f"{sc.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``saved`` wrote and nobody reads any more."""
    for table in tables:
        for folder in {f.rpartition("/")[0] for f in table.inputFiles()}:
            Files(table.sparkSession, folder).remove(folder)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def batch_of(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def respelled(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts with each byte replaced by its entry in ``table``, which must leave the bytes beyond ASCII alone."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[data]))


#: Bits of a hash table that tells workers which keys are worth a look. Its size is fixed: more keys only let more strangers pass.
FILTER_BITS = 1 << 27


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The filter of the 64-bit hashes in the only column of ``hashes``."""
    slots = hashes.toDF("h").selectExpr(f"h & {FILTER_BITS - 1} AS slot").selectExpr("slot >> 6 AS place", "shiftleft(1L, CAST(slot & 63 AS INT)) AS bit")
    found = slots.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 6, np.uint64)
    table[np.asarray(found["place"], np.int64)] = np.asarray(found["bits"], np.int64).view(np.uint64)
    return table


def passing(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter lets through."""
    slot = hashes & np.uint64(FILTER_BITS - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
