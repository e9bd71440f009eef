"""Queries over the sensor-reading export table (``device_export``).

The export keeps every column as text, exactly as devices sent it; these
queries sort, deduplicate, normalise and summarise it on Spark.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import export as X
from linkrank.operators import series
from linkrank.operators.tables import top_n, total_order, with_position
from linkrank.operators.typed import EXPORT_TYPES, typed_rows
from linkrank.session import scratch_path, stored
from linkrank.sources.csv import read_csv, write_csv, write_csv_partitioned
from linkrank.sources.tables import read_table

log = logging.getLogger(__name__)


def device_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The export table as stored."""
    return read_table(spark, sf_dir, "device_export")


def sort_multi_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with its position when sorted by cca2 ascending, then timestamp descending."""
    table = device_export(spark, sf_dir)
    return with_position(table, total_order(table, ["cca2", "timestamp"], [True, False]))


def table_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Any ten rows; the schema is logged and is the frame's schema."""
    table = device_export(spark, sf_dir)
    log.info("schema: %s", table.schema.simpleString())
    return table.limit(10)


def sorted_top_n(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first ten rows in cca2 then timestamp order, with their position."""
    table = device_export(spark, sf_dir)
    return top_n(table, total_order(table, ["cca2", "timestamp"]), 10)


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The export written as a CSV folder (header in each part file) and read back."""
    path = scratch_path(spark, "export-csv")
    write_csv(device_export(spark, sf_dir), path)
    return read_csv(spark, path)


def export_country_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and distinct devices per cca2 value as written."""
    return X.country_counts(device_export(spark, sf_dir))


def export_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The export without exact repeats."""
    return X.dedup_rows(device_export(spark, sf_dir))


def export_latest_per_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device's latest reading by event time."""
    return X.latest_per_device(device_export(spark, sf_dir))


def export_timestamp_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per timestamp format; unusable rows are written to a quarantine table."""
    counts, quarantine = X.timestamp_audit(device_export(spark, sf_dir))
    path = scratch_path(spark, "export-quarantine")
    quarantine.write.parquet(path)
    log.info("quarantined rows written to %s", path)
    return counts


def export_typed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct export rows in a typed table; rows with cells that don't convert go to a quarantine table."""
    rows = stored(X.dedup_rows(device_export(spark, sf_dir)), "export-rows")
    typed, rejected = typed_rows(rows, EXPORT_TYPES)
    path = scratch_path(spark, "export-rejected")
    rejected.write.parquet(path)
    log.info("rejected rows written to %s", path)
    return stored(typed, "export-typed")


def export_top_n_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three latest distinct readings per normalised country code."""
    return X.top_per_country(device_export(spark, sf_dir), 3)


def export_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings more than an hour behind an earlier-arriving reading."""
    return X.late_rows(device_export(spark, sf_dir))


def export_partitioned_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one CSV folder per cca2 value, sorted by timestamp, then summarise the folders."""
    table = device_export(spark, sf_dir)
    path = scratch_path(spark, "export-by-country")
    write_csv_partitioned(table.withColumn("timestamp", F.trim("timestamp")), path, "cca2", ["timestamp"])
    written = spark.read.option("header", True).schema(table.schema).csv(path)
    return written.groupBy("cca2").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.trim("timestamp")).alias("first_timestamp"),
        F.max(F.trim("timestamp")).alias("last_timestamp"),
    )


def export_sort_numeric_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row positioned by normalised country code, then true event time."""
    rows, order = X.numeric_time_order(device_export(spark, sf_dir))
    ties = [F.col("reading_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first()]
    return with_position(rows, order + ties)


def export_hourly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct readings per UTC hour and country code."""
    return X.hourly_counts(device_export(spark, sf_dir))


def export_device_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device: readings, first and last event time, mean temperature."""
    return X.device_summary(device_export(spark, sf_dir))


def export_device_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device: stretches of more than 24 hours without a reading."""
    return X.device_gaps(device_export(spark, sf_dir))


def export_asof_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each reading beside the latest earlier one from another device in its country."""
    return series.latest_elsewhere(device_export(spark, sf_dir))


def export_hourly_temperatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device's temperature at every full hour between its first and last reading."""
    return series.hourly_temperatures(device_export(spark, sf_dir))
