"""Physical layout choices for the link and rank tables.

None of these change a result; they change how rows are spread over
partitions, what is kept in memory and how often lineage is cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """How PageRank lays out links, ranks and contributions.

    key_partitions
        Hash-partition links by source into this many partitions (default:
        the session's shuffle partition count, which makes each iteration's
        rank vector co-partitioned with the links for free).
    partition_ranks
        Also hash-partition every rank vector by node into ``key_partitions``
        (needed when that differs from the shuffle partition count).
    spread_links
        Instead of keying, spread links evenly over this many partitions
        regardless of key.  The per-iteration join then shuffles both sides.
    contribution_partitions
        Spread each iteration's contributions over this many partitions,
        regardless of key, before they are summed.
    coalesce_contributions
        Merge each iteration's contributions into at most this many
        partitions without a shuffle.
    cache_links, cache_ranks, cache_contributions
        Keep these tables in memory (spilling to disk); ranks and
        contributions are released when the lineage is cut, links when the
        ranking ends.  Links that aren't kept are written to the checkpoint
        folder once and read from there.
    checkpoint_every
        Cut lineage by checkpointing the rank vector every this many
        iterations (0: never).  Checkpoints go to the session's shared
        checkpoint folder, so a lost executor costs at most this many
        iterations of recomputation.
    integer_ids
        With keyed links, replace node names by 64-bit ids from a node
        dictionary for the whole loop, and restore names in the result.
        Joins, sorts and shuffles then handle fixed-width keys, and the
        cached links take less memory, which pays where names are long and
        iterations many: replacing the names first takes longer than the
        whole ranking of a graph with short names.
    split_heavy_sources, min_heavy_degree
        The edges of a source whose out-degree exceeds both
        ``min_heavy_degree`` and the average number of edges per partition
        are split over several salt values, and its rank is repeated for
        each.  Fewer sources than partitions can pass that bar, so the list
        of them that is broadcast is bounded by the partition count.
    """

    key_partitions: int | None = None
    partition_ranks: bool = False
    spread_links: int | None = None
    contribution_partitions: int | None = None
    coalesce_contributions: int | None = None
    cache_links: bool = True
    cache_ranks: bool = False
    cache_contributions: bool = False
    checkpoint_every: int = 5
    integer_ids: bool = False
    split_heavy_sources: bool = True
    min_heavy_degree: int = 10_000

    @property
    def keyed(self) -> bool:
        return self.spread_links is None


# Storage level for every table this package keeps: memory first, spill to disk.
KEEP = StorageLevel.MEMORY_AND_DISK


def partition_by_key(df: DataFrame, partitions: int, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` so every key sits in exactly one partition."""
    return df.repartition(partitions, key)


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly (round robin) over ``partitions``, regardless of key."""
    return df.repartition(partitions)


def coalesce_partitions(df: DataFrame, partitions: int) -> DataFrame:
    """Merge partitions down to at most ``partitions`` without a shuffle."""
    return df.coalesce(partitions)


def partition_profile(df: DataFrame) -> DataFrame:
    """``partition INT, rows BIGINT`` for every non-empty partition of ``df``.

    Counting happens inside each partition before a tiny shuffle, so
    profiling a skewed table moves one row per partition.
    """
    return (
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

