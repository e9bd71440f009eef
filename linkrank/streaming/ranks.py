"""Recompute ranks over all link files so far each time new files arrive,
publishing every result atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.layout import Layout
from linkrank.operators.ranking import pagerank
from linkrank.streaming.common import BATCH_PREFIX, complete_folders, line_files, new_folder
from linkrank.streaming.edges import append_new_edges, read_edge_store

# Prefix of published rank versions inside the publish folder.
VERSION_PREFIX = "ranks-"
LINK_FILE_PREFIX = "link"


def refresh_ranks(
    spark: SparkSession,
    source_dir: str,
    publish_dir: str,
    checkpoint_location: str,
    iterations: int = 10,
    dialect: str = "wiki",
    layout: Layout = Layout(),
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that re-ranks all link files seen so far after each batch.

    New distinct edges go to an edge store under ``publish_dir/_edges``;
    ranks over the whole store are written to a new version folder
    ``publish_dir/ranks-<batch>-<token>``.  A version becomes visible to
    :func:`read_published_ranks` only when its completion marker exists, so
    readers see either the previous or the new ranks, never a partial
    write.  Only files named ``link*`` contribute.
    """
    edge_dir = f"{publish_dir.rstrip('/')}/_edges"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # Each part is skipped on replay once its own output is complete.
        if batch_id not in complete_folders(spark, edge_dir, BATCH_PREFIX):
            links = batch.where(F.col("file_name").startswith(LINK_FILE_PREFIX))
            append_new_edges(spark, edge_dir, dialect, links, batch_id, new_folder(edge_dir, BATCH_PREFIX, batch_id))
        if batch_id not in complete_folders(spark, publish_dir, VERSION_PREFIX):
            ranks = pagerank(read_edge_store(spark, edge_dir).select("src", "dst"), iterations, layout)
            ranks.write.parquet(new_folder(publish_dir, VERSION_PREFIX, batch_id))

    writer = (
        line_files(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_published_ranks(spark: SparkSession, publish_dir: str) -> DataFrame:
    """The newest complete rank version in ``publish_dir``."""
    versions = complete_folders(spark, publish_dir, VERSION_PREFIX)
    if not versions:
        raise FileNotFoundError(f"no published ranks in {publish_dir}")
    return spark.read.parquet(versions[max(versions)])
