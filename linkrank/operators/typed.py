"""Convert a table of text columns to typed ones, setting aside the rows that don't convert."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.time import event_time

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Column of the sensor export: (name, type) in the typed table.  Text columns stay as they are.
EXPORT_TYPES = {
    "reading_id": ("reading_id", "bigint"),
    "device_id": ("device_id", "bigint"),
    "latitude": ("latitude", "double"),
    "longitude": ("longitude", "double"),
    "temp": ("temp", "double"),
    "humidity": ("humidity", "int"),
    "battery_level": ("battery_level", "int"),
    "co2_level": ("co2_level", "int"),
    "timestamp": ("event_time", "timestamp"),
}


def converted(cell: Column, kind: str) -> Column:
    """The value of a text cell, surrounding spaces ignored; null if it is empty or doesn't convert."""
    text = F.trim(cell)
    if kind == "timestamp":
        return event_time(text)
    if kind == "double":
        number = F.when(text.rlike(DECIMAL), text.try_cast("double"))
        return F.when(F.abs(number) < float("inf"), number)
    return F.when(text.rlike(INTEGER), text.try_cast(kind))


def typed_rows(rows: DataFrame, types: Mapping[str, tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """``(typed, rejected)``: the rows whose cells all convert, and the others unchanged.

    ``types`` gives the new name and type of each column to convert.  A null
    or empty cell gives null; any other must convert.
    """
    fails = [converted(F.col(c), kind).isNull() & (F.trim(c) != "") for c, (_, kind) in types.items()]
    failed = F.exists(F.array(*[F.coalesce(f, F.lit(False)) for f in fails]), lambda f: f)
    columns = [converted(F.col(c), types[c][1]).alias(types[c][0]) if c in types else F.col(c) for c in rows.columns]
    return rows.where(~failed).select(*columns), rows.where(failed)
