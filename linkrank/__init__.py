"""Link analysis and large-table sorting on Spark DataFrames.

The package turns raw edge-list lines (whitespace-separated web graphs and
tab-separated wiki link dumps) into clean edge tables, ranks their nodes with
fixed-iteration, unnormalised PageRank under a choice of partitioning and
caching layouts, and sorts CSV exports by several keys.  Every step is a
DataFrame transformation, so Catalyst plans it and the work stays on the
executors.

Subpackages:

* ``linkrank.functions``  column expressions (line parsing, rank-line text,
  timestamp normalisation)
* ``linkrank.sources``    readers and writers for text, CSV and rank lines
* ``linkrank.operators``  DataFrame -> DataFrame building blocks
* ``linkrank.plans``      whole jobs (file to file) and table queries
* ``linkrank.streaming``  incremental ingestion and refresh with Structured
  Streaming
"""

from linkrank.operators.layout import Layout
from linkrank.operators.ranking import mean_rank, pagerank

__all__ = ["Layout", "mean_rank", "pagerank"]
