"""Readings of many devices side by side: the latest earlier reading of
another device, and temperatures on a common hourly grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.time import country_code, event_time, numeric_id, parsed_temperature, utc_hour
from linkrank.operators.export import dedup_rows
from linkrank.operators.tables import top_n_per_group
from linkrank.session import short_lived, stored

HOUR = 3600


def _readings(export: DataFrame) -> DataFrame:
    """``device_id, reading_id, country, t, temp`` of the distinct rows with a time and a temperature."""
    parsed = dedup_rows(export).select(
        "device_id", "reading_id", country_code("cca2").alias("country"), event_time("timestamp").alias("t"), parsed_temperature("temp").alias("temp")
    )
    return parsed.where("t IS NOT NULL AND temp IS NOT NULL")


def _with_rival(rows: DataFrame, *group: str) -> DataFrame:
    """``rows`` with ``rival``: the last reading before ``r`` in its group that another device sent."""
    order = Window.partitionBy(*group).orderBy("r")
    before = F.lag("r").over(order)
    # Where the device changes, the reading before is the rival until it changes again.
    change = F.when(before["device_id"] != F.col("r.device_id"), before)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("change", change).withColumn("rival", F.last("change", ignorenulls=True).over(so_far)).drop("change")


def latest_elsewhere(export: DataFrame, block_seconds: int = HOUR) -> DataFrame:
    """Each reading beside the latest earlier one from another device in its country.

    Returns ``reading_id, device_id, event_time, temp`` and the partner's
    ``other_reading_id, other_device_id, other_time, other_temp``, null if
    there is none.  Of equally late partners the one with the greatest
    reading id, device id and temperature counts.  Rows that repeat another
    in all columns count once; those without time, country or temperature are
    left out.

    Each country's readings are cut into blocks of time.  A block needs just
    two readings from before it, the last one and the last one from another
    device, so a country with most of the readings is spread over many tasks.
    """
    with short_lived(export.sparkSession) as held:
        reading = F.struct("t", numeric_id("reading_id").alias("rid"), numeric_id("device_id").alias("did"), "temp", "reading_id", "device_id")
        rows = _readings(export).where("country IS NOT NULL").select(
            "country", F.floor(F.unix_seconds("t") / F.lit(block_seconds)).alias("block"), reading.alias("r")
        )
        rows = held(rows, "readings")
        # The last readings of the last two devices in each block.
        by_device = rows.groupBy("country", "block", F.col("r.device_id").alias("device_id")).agg(F.max("r").alias("r"))
        last_two = top_n_per_group(by_device, ["country", "block"], [F.desc("r")], 2).select("country", "block", "r")
        ends = _with_rival(last_two, "country").groupBy("country", "block").agg(F.max(F.struct("r", "rival")).alias("end"))
        ends = ends.withColumn("end", F.lag("end").over(Window.partitionBy("country").orderBy("block")))
        brought = ends.select("country", "block", F.explode(F.array("end.r", "end.rival")).alias("r")).where("r IS NOT NULL")
        every = _with_rival(rows.withColumn("own", F.lit(True)).unionByName(brought.withColumn("own", F.lit(False))), "country", "block")
        earlier = Window.partitionBy("country", "block").orderBy(F.unix_micros("r.t")).rangeBetween(Window.unboundedPreceding, -1)
        found = every.withColumn("last", F.max(F.struct("r", "rival")).over(earlier)).where("own")
        partner = F.when(F.col("last.r.device_id") != F.col("r.device_id"), F.col("last.r")).otherwise(F.col("last.rival"))
        names = {"reading_id": "reading_id", "device_id": "device_id", "t": "time", "temp": "temp"}
        own = [F.col(f"r.{c}").alias("event_time" if c == "t" else c) for c in names]
        return stored(found.withColumn("p", partner).select(*own, *[F.col(f"p.{c}").alias(f"other_{n}") for c, n in names.items()]), "partners")


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def hourly_temperatures(export: DataFrame) -> DataFrame:
    """``device_id, hour, temp`` for every full UTC hour between a device's first and last reading.

    The temperature is that of the reading at the hour, or else lies on the
    straight line between the readings before and after it.  Readings of a
    device at one time count as one with their mean.  Rows that repeat
    another in all columns count once; those without time or temperature are
    left out.

    Only the first and last reading of an hour have a full hour beside them,
    so a device counts with one row per hour, however often it reports.
    """
    moments = _readings(export).groupBy("device_id", "t").agg(F.avg("temp").alias("temp"))
    reading = F.struct("t", "temp")
    hours = moments.groupBy("device_id", utc_hour("t").alias("hour")).agg(F.min(reading).alias("next"), F.max(reading).alias("last"))
    before = F.lag("last").over(Window.partitionBy("device_id").orderBy("hour"))
    # A device's first reading has an hour of its own only if it was taken at that very instant.
    steps = hours.select("device_id", "next", "hour", before.alias("before")).where("before IS NOT NULL OR next.t = hour")
    first = F.coalesce(F.unix_seconds(utc_hour("before.t")) + HOUR, F.unix_seconds("hour"))
    spans = steps.where(first <= F.unix_seconds("hour")).select("device_id", "next", "before", F.explode(F.sequence(first, F.unix_seconds("hour"), F.lit(HOUR).cast("long"))).alias("s"))
    hour = F.timestamp_seconds("s")
    share = _seconds_between(F.col("before.t"), hour) / _seconds_between(F.col("before.t"), F.col("next.t"))
    line = F.col("before.temp") + (F.col("next.temp") - F.col("before.temp")) * share
    return spans.select("device_id", hour.alias("hour"), F.when(hour == F.col("next.t"), F.col("next.temp")).otherwise(line).alias("temp"))
