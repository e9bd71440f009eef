"""Text files as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _without_final_cr(lines: DataFrame) -> DataFrame:
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``.

    ``path`` may be a file, a folder or a glob such as ``dir/link*``.  A line
    feed or a CR LF ends a line; a CR elsewhere in a line stays.  Splittable:
    large files are read in parallel.
    """
    return _without_final_cr(spark.read.option("lineSep", "\n").text(path))


def read_matching_lines(spark: SparkSession, folder: str, pattern: str = "link*") -> DataFrame:
    """Lines of the files in ``folder`` whose names match ``pattern``.

    The pattern is matched case-sensitively against file names only, so
    other files in the folder (redirect lists, read-me files) contribute no
    row.
    """
    return _without_final_cr(spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder))
