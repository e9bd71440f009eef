"""Structured Streaming jobs: incremental edge ingestion, rank refresh as
link files arrive, and the export's hourly counts, deduplication and silent
devices.

Every job keeps its progress in a checkpoint location, so a stopped job
restarts where it left off; sinks are either Spark's exactly-once file sink
or one fresh folder per micro-batch that counts once complete, so a
replayed batch is skipped and nothing is deleted.
"""

from linkrank.streaming.edges import ingest_edges, read_edge_store
from linkrank.streaming.ranks import read_published_ranks, refresh_ranks

__all__ = [
    "ingest_edges",
    "read_edge_store",
    "read_published_ranks",
    "refresh_ranks",
]
