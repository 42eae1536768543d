"""Column functions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from refaudit.functions.text import parse_flag, parse_number, phone_key, title_case, whole_days
from refaudit.functions.times import is_valid_zone, parse_instant, parse_iso_date, to_wall_clock


def _one(spark, col_expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col_expr(F.col("v"))).collect()]


def test_parse_instant(spark):
    got = _one(
        spark,
        parse_instant,
        ["2024-05-14T06:17:03+07:00", "2024-05-01T05:17:31.123Z", "2024-05-01 05:17:31", "junk", "", None,
         "N/A", "0000-00-00 00:00:00", "2024-02-30T00:00:00Z", "2024"],
    )
    assert got[0] == dt.datetime(2024, 5, 13, 23, 17, 3)
    assert got[1] == dt.datetime(2024, 5, 1, 5, 17, 31, 123000)
    assert got[2] == dt.datetime(2024, 5, 1, 5, 17, 31)
    assert got[3:] == [None] * 7


def test_wall_clock_and_zones(spark):
    df = spark.createDataFrame(
        [("2024-05-31T16:30:00Z", "Asia/Makassar"), ("2024-05-31T16:30:00Z", "Mars/Olympus"),
         ("2024-05-31T16:30:00Z", "UTC+7"), (None, "Asia/Jakarta"), ("2024-05-31T16:30:00Z", None)],
        "t string, z string",
    )
    rows = df.select(to_wall_clock(parse_instant("t"), F.col("z")).alias("w"), is_valid_zone("z").alias("ok")).collect()
    assert rows[0].w == dt.datetime(2024, 6, 1, 0, 30)
    assert rows[1].w == dt.datetime(2024, 5, 31, 16, 30) and not rows[1].ok
    assert rows[2].w == dt.datetime(2024, 5, 31, 16, 30) and not rows[2].ok
    assert rows[3].w is None and rows[3].ok
    assert rows[4].w == dt.datetime(2024, 5, 31, 16, 30) and not rows[4].ok


def test_title_case(spark):
    got = _one(spark, title_case, ["12ab3cd", "o'neil mc-DONALD", None, "none", "NAN", "ÑRIZU nari", "  two  spaces "])
    assert got == ["12Ab3Cd", "O'Neil Mc-Donald", "", "", "", "Ñrizu Nari", "  Two  Spaces "]


def test_parse_number_and_days(spark):
    values = ["10 days", "1e3", "1e3 days", "-5 days", ".5x", "none", "nan", "1,000 days", " 30 Days", "7.5 days", "0", None]
    got = _one(spark, parse_number, values)
    assert got == [10.0, 1000.0, 1.0, -5.0, 0.5, None, None, 1.0, 30.0, 7.5, 0.0, None]
    days = _one(spark, lambda c: whole_days(parse_number(c)), values)
    assert days == [10, 1000, 1, -5, 0, 0, 0, 1, 30, 7, 0, 0]


def test_flags_dates_phones(spark):
    assert _one(spark, parse_flag, ["YES", "1", "y", None, " true ", "no", "FALSE"]) == [True, True, False, False, True, False, False]
    assert _one(spark, parse_iso_date, ["2024-02-30", "31/12/2024", "unknown", "2024-12-31", None]) == [
        None, None, None, dt.date(2024, 12, 31), None]
    assert _one(spark, phone_key, ["+62 812-1", "08121", "", None, "0812 3456"]) == ["08121", "08121", None, None, "08123456"]
