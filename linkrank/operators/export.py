"""Analyses of a sensor-reading export whose columns are all strings.

Event time, country code and the numeric reading id are normalised with
the expressions in ``linkrank.functions.time``; everything here is grouped
aggregation or windowing with bounded per-task work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.time import (
    country_code,
    event_time,
    numeric_id,
    parsed_temperature,
    timestamp_format,
    utc_hour,
)
from linkrank.operators.tables import top_n_per_group
from linkrank.session import shuffle_partitions, stored

# Lateness beyond which a reading counts as late, in seconds.
LATE_AFTER_SECONDS = 3600


def dedup_rows(export: DataFrame) -> DataFrame:
    """Drop rows that repeat another row in every column (null equals null)."""
    return export.dropDuplicates()


def country_counts(export: DataFrame) -> DataFrame:
    """``cca2, rows, devices`` per cca2 value exactly as written (null is a group)."""
    return export.groupBy("cca2").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("device_id").alias("devices")
    )


def timestamp_formats(export: DataFrame) -> DataFrame:
    """The export with ``format``: the class of its raw timestamp text."""
    return export.withColumn("format", timestamp_format("timestamp"))


def timestamp_audit(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(counts, quarantine)``: rows per timestamp format, and the rows whose
    timestamp is null, empty or unrecognised, unchanged."""
    classified = timestamp_formats(export)
    counts = classified.groupBy("format").agg(F.count(F.lit(1)).alias("rows"))
    quarantine = classified.where(F.col("format").isin("null", "empty", "other")).select(*export.columns)
    return counts, quarantine


def with_event_time(export: DataFrame) -> DataFrame:
    return export.withColumn("event_time", event_time("timestamp"))


def latest_per_device(export: DataFrame) -> DataFrame:
    """Each device's reading with the greatest event time (ties: greater reading id).

    A max over a struct is an ordinary aggregate with partial results per
    partition, so a device sending a large share of the rows costs no more
    than any other.
    """
    timed = with_event_time(export).where(F.col("event_time").isNotNull())
    best = F.max(
        F.struct(
            F.col("event_time"),
            numeric_id("reading_id").alias("rid"),
            F.col("reading_id"),
            F.col("cca2"),
            F.col("temp"),
        )
    ).alias("best")
    return timed.groupBy("device_id").agg(best).select(
        "device_id",
        F.col("best.reading_id").alias("reading_id"),
        F.col("best.event_time").alias("event_time"),
        F.col("best.cca2").alias("cca2"),
        F.col("best.temp").alias("temp"),
    )


def top_per_country(export: DataFrame, n: int = 3) -> DataFrame:
    """Per country code, the ``n`` latest distinct readings (ties: greater reading id)."""
    timed = (
        dedup_rows(export)
        .select(
            country_code("cca2").alias("country_code"),
            event_time("timestamp").alias("event_time"),
            "reading_id",
            numeric_id("reading_id").alias("rid"),
        )
        .where(F.col("country_code").isNotNull() & F.col("event_time").isNotNull())
    )
    order = [F.col("event_time").desc(), F.col("rid").desc_nulls_last(), F.col("reading_id").desc()]
    ranked = top_n_per_group(timed, ["country_code"], order, n, name="position")
    return ranked.select("country_code", F.col("position").cast("int"), "reading_id", "event_time")


def late_rows(export: DataFrame, ranges: int | None = None) -> DataFrame:
    """Readings whose event time is more than an hour before the greatest
    event time among readings with a smaller (numeric) reading id.

    Arrival order is split into id ranges of about as many rows each, as many
    as the session has shuffle partitions unless ``ranges`` says otherwise.
    The running maximum is computed inside each range, and the maxima of
    earlier ranges come from a running max over one row per range.
    """
    timed = dedup_rows(export).select(
        "reading_id", numeric_id("reading_id").alias("rid"), event_time("timestamp").alias("event_time")
    ).where(F.col("rid").isNotNull())
    spread = timed.repartitionByRange(ranges or shuffle_partitions(export.sparkSession), "rid")
    # Stored, since both uses below need the same ranges.
    bucketed = stored(spread.withColumn("bucket", F.spark_partition_id()), "id-ranges")
    within = Window.partitionBy("bucket").orderBy("rid").rangeBetween(Window.unboundedPreceding, -1)
    per_bucket = bucketed.groupBy("bucket").agg(F.max("event_time").alias("bucket_max"))
    earlier = per_bucket.select(
        "bucket",
        F.max("bucket_max")
        .over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_bucket"),
    )
    seen = bucketed.withColumn("inside", F.max("event_time").over(within)).join(earlier, "bucket")
    seen = seen.withColumn("seen_before", F.greatest("inside", "before_bucket"))
    lateness = F.unix_micros("seen_before") - F.unix_micros("event_time")
    return seen.where(
        F.col("event_time").isNotNull() & (lateness > F.lit(LATE_AFTER_SECONDS * 1_000_000))
    ).select(
        "reading_id",
        "event_time",
        "seen_before",
        F.floor(lateness / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    )


def numeric_time_order(export: DataFrame):
    """Columns and order for sorting by normalised country code then true event time."""
    cols = [
        country_code("cca2").alias("country_code"),
        event_time("timestamp").alias("event_time"),
        F.col("reading_id"),
        F.col("timestamp"),
    ]
    order = [F.col("country_code").asc_nulls_last(), F.col("event_time").asc_nulls_last()]
    return export.select(*cols), order


def hourly_counts(export: DataFrame) -> DataFrame:
    """``hour, country_code, readings`` over distinct rows with an event time."""
    timed = dedup_rows(export).select(
        event_time("timestamp").alias("event_time"), country_code("cca2").alias("country_code")
    )
    return (
        timed.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour("event_time").alias("hour"), "country_code")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def device_summary(export: DataFrame) -> DataFrame:
    """``device_id, readings, first_time, last_time, avg_temp`` over distinct rows."""
    rows = dedup_rows(export).select(
        "device_id", event_time("timestamp").alias("event_time"), parsed_temperature("temp").alias("t")
    )
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.avg("t").alias("avg_temp"),
    )


def device_gaps(export: DataFrame, hours: int = 24) -> DataFrame:
    """``device_id, gap_start, gap_end, gap_seconds``: silences of more than ``hours`` hours.

    Time is cut into blocks of that length, so a silence can only lie between
    the last reading of one block and the first of the device's next one.  A
    busy device thus counts with one row per block, not one per reading.
    """
    seconds = hours * 3600
    timed = export.select("device_id", event_time("timestamp").alias("t")).where(F.col("t").isNotNull())
    blocks = timed.groupBy("device_id", F.floor(F.unix_seconds("t") / F.lit(seconds)).alias("block")).agg(
        F.min("t").alias("first"), F.max("t").alias("gap_start")
    )
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("block"))
    silence = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return blocks.withColumn("gap_end", following).where(silence > F.lit(seconds * 1_000_000)).select(
        "device_id", "gap_start", "gap_end", F.floor(silence / F.lit(1_000_000)).cast("long").alias("gap_seconds")
    )
