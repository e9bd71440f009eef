"""Append only new edges to a distinct edge table as edge-list files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linkrank.operators.edges import parse_edges
from linkrank.streaming.common import empty, line_files, once_per_batch, read_batches

EDGE_SCHEMA = StructType(
    [
        StructField("src", StringType()),
        StructField("dst", StringType()),
        StructField("first_line_id", LongType()),
    ]
)


def new_edges(batch: DataFrame, known: DataFrame | None, dialect: str) -> DataFrame:
    """Distinct edges of ``batch`` (with their least line id) not already ``known``."""
    parsed = parse_edges(batch, dialect, keep=("line_id",))
    firsts = parsed.groupBy("src", "dst").agg(F.min("line_id").alias("first_line_id"))
    if known is None:
        return firsts
    return firsts.join(known.select("src", "dst"), ["src", "dst"], "left_anti")


def append_new_edges(spark: SparkSession, table_dir: str, dialect: str, batch: DataFrame, batch_id: int, path: str) -> None:
    known = read_batches(spark, table_dir, EDGE_SCHEMA, before=batch_id)
    new_edges(batch, known, dialect).write.parquet(path)


def ingest_edges(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_location: str,
    dialect: str = "whitespace",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that appends each arriving file's new edges to ``table_dir``.

    Each micro-batch compares its distinct edges with those of earlier
    batches and writes the new ones to a fresh folder of ``table_dir``; with
    the stream's checkpoint and the completion markers this makes the table
    exactly-once across restarts.
    """
    write = once_per_batch(
        spark, table_dir, lambda batch, batch_id, path: append_new_edges(spark, table_dir, dialect, batch, batch_id, path)
    )
    writer = (
        line_files(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_edge_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """The distinct edge table written by :func:`ingest_edges`."""
    stored = read_batches(spark, table_dir, EDGE_SCHEMA)
    return stored if stored is not None else empty(spark, EDGE_SCHEMA)
