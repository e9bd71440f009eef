import datetime as dt

from pyspark.sql import functions as F
from linkrank.operators import export as X

COLUMNS = [
    "reading_id", "device_id", "device_name", "ip", "cca2", "country", "latitude", "longitude",
    "temp", "humidity", "battery_level", "co2_level", "status", "timestamp", "note",
]


def export(spark, rows):
    """Made-up export rows: (reading_id, device_id, cca2, temp, timestamp)."""
    full = [(r[0], r[1], "d", "10.0.0.1", r[2], "c", "0", "0", r[3], "1", "1", "1", "ok", r[4], None) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in COLUMNS))


UTC = dt.timezone.utc


def test_event_time_is_independent_of_session_zone(spark):
    df = export(spark, [("1", "d1", "US", "1", "2026-03-04T04:59:59Z"), ("2", "d1", "US", "1", "1772600400")])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = sorted(r.hour for r in X.hourly_counts(df).select(F.unix_seconds("hour").alias("hour")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == [1772600400 - 3600, 1772600400]


def brute_force_late(rows):
    kept = sorted(set(rows), key=lambda r: int(r[0]))
    out = []
    for i, r in enumerate(kept):
        et = r[1]
        before = [q[1] for q in kept if int(q[0]) < int(r[0]) and q[1] is not None]
        if et is not None and before and (max(before) - et).total_seconds() > 3600:
            out.append((r[0], et, max(before), int((max(before) - et).total_seconds())))
    return sorted(out)


def test_late_rows_match_brute_force(spark):
    base = 1772323200
    stamps = [0, 600, 7300, 3500, 3700, 9000, 100, 8999, 5400, 20000, 16300, 16399]
    rows = [(str(i + 1), "d", "US", "1", str(base + s)) for i, s in enumerate(stamps)]
    rows += [("5", "d", "US", "1", str(base + 3700)), ("13", "d", "US", "1", None), ("14", "d", "US", "1", "bad"), ("999999999999", "d", "US", "1", str(base))]
    df = export(spark, rows)
    got = sorted(
        (r.reading_id, r.event_time, r.seen_before, r.lateness_seconds)
        for r in X.late_rows(df, ranges=3).collect()
    )
    as_time = [
        (r[0], None if r[4] in (None, "bad") else dt.datetime.fromtimestamp(int(r[4]), UTC).replace(tzinfo=None))
        for r in rows
    ]
    assert got == brute_force_late(as_time)


def test_latest_per_device_breaks_ties_by_numeric_id(spark):
    df = export(spark, [("9", "a", "US", "1", "1772323226"), ("10", "a", "DE", "2", "1772323226"), ("8", "b", "FR", "3", None)])
    got = X.latest_per_device(df).collect()
    assert [(r.device_id, r.reading_id, r.cca2) for r in got] == [("a", "10", "DE")]


def test_top_per_country_dedups_and_normalises(spark):
    rows = [(str(i), "d", [" us", "US", "de"][i % 3], "1", str(1772323200 + i)) for i in range(12)]
    df = export(spark, rows + rows[:3])
    got = sorted((r.country_code, r.position, r.reading_id) for r in X.top_per_country(df, 3).collect())
    assert got == [("DE", 1, "11"), ("DE", 2, "8"), ("DE", 3, "5"), ("US", 1, "10"), ("US", 2, "9"), ("US", 3, "7")]


def test_device_summary_and_audit(spark):
    df = export(spark, [("1", "a", "US", " 20 ", "1772323226"), ("1", "a", "US", " 20 ", "1772323226"),
                        ("2", "a", "US", "x", "bad"), ("3", "b", "US", None, "")])
    summary = {r.device_id: r for r in X.device_summary(df).collect()}
    assert summary["a"].readings == 2 and summary["a"].avg_temp == 20.0 and summary["b"].first_time is None
    counts, quarantine = X.timestamp_audit(df)
    assert sorted((r.format, r.rows) for r in counts.collect()) == [("empty", 1), ("other", 1), ("seconds", 2)]
    assert sorted(r.reading_id for r in quarantine.collect()) == ["2", "3"]


def test_device_gaps_are_longer_than_the_interval(spark):
    base, day = 1772323200 + 3600, 86400
    stamps = {"a": [0, day, 2 * day + 1, 2 * day + 1, 5 * day + 7, 5 * day + 8], "b": [0], "c": [3 * day, 0, day + day // 2]}
    rows = [("1", d, "US", "1", str(base + s)) for d, times in stamps.items() for s in times] + [("2", "b", "US", "1", "bad")]
    start = dt.datetime.fromtimestamp(base, UTC).replace(tzinfo=None)
    got = sorted((r.device_id, int((r.gap_start - start).total_seconds()), int((r.gap_end - start).total_seconds()), r.gap_seconds)
                 for r in X.device_gaps(export(spark, rows)).collect())
    assert got == [
        ("a", day, 2 * day + 1, day + 1),
        ("a", 2 * day + 1, 5 * day + 7, 3 * day + 6),
        ("c", 0, day + day // 2, day + day // 2),
        ("c", day + day // 2, 3 * day, day + day // 2),
    ]
