"""Time-zone handling: every zone treated as valid converts in Spark; unknown names fall back to UTC."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from voxtally.functions.times import IANA_ZONES, local_wall, utc_date, zone_name


def test_every_known_zone_converts(spark):
    df = spark.createDataFrame([(z,) for z in IANA_ZONES], "zone string").withColumn(
        "ts", F.lit(datetime(2026, 3, 29, 1, 30, tzinfo=timezone.utc)))
    rows = df.select("zone", local_wall("ts", zone_name("zone")).alias("local")).collect()
    assert len(rows) == len(IANA_ZONES) and all(r.local is not None for r in rows)


def test_zone_fallbacks_and_dst(spark):
    # Made-up profile zones: a Windows name, junk, and a missing value.
    df = spark.createDataFrame([("Pacific Standard Time",), ("Mars/Olympus",), (None,), ("Europe/Paris",)], "z string")
    ts = F.lit(datetime(2026, 7, 1, 12, 0, tzinfo=timezone.utc))
    got = {r.z: (r.zone, r.local) for r in df.select("z", zone_name("z").alias("zone"),
                                                     local_wall(ts, zone_name("z")).alias("local")).collect()}
    assert got["Pacific Standard Time"] == ("America/Los_Angeles", datetime(2026, 7, 1, 5, 0))
    assert got["Mars/Olympus"] == ("UTC", datetime(2026, 7, 1, 12, 0))
    assert got[None] == ("UTC", datetime(2026, 7, 1, 12, 0))
    assert got["Europe/Paris"] == ("Europe/Paris", datetime(2026, 7, 1, 14, 0))


def test_utc_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        d = spark.range(1).select(utc_date(F.lit(datetime(2026, 5, 1, 2, 0, tzinfo=timezone.utc))).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(d) == "2026-05-01"


def test_hour_that_clocks_repeat(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = F.explode(F.array(*[F.lit(datetime(2026, 11, 1, h, 30, tzinfo=timezone.utc)) for h in (4, 5, 6)]))
        rows = spark.range(1).select(instants.alias("t")).select(local_wall("t", F.lit("UTC")).alias("utc")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.utc for r in rows] == [datetime(2026, 11, 1, h, 30) for h in (4, 5, 6)]
