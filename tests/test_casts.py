"""Wire-text casts give the same values with ANSI mode on or off and in any session zone."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from pricetrail.functions.casts import epoch_to_date, format_day, parse_day, to_amount, to_flag, to_score, utc_date

CASES = [
    (to_flag, "1", True), (to_flag, " yes ", True), (to_flag, "FALSE", False), (to_flag, "2", None), (to_flag, None, None),
    (to_score, " 85 ", 85), (to_score, "85.7", 85), (to_score, "1e2", None), (to_score, "", None), (to_score, "N/A", None),
    (to_score, "-3.2", -3), (to_score, "99999999999", None),
    (to_amount, "1.005", decimal.Decimal("1.01")), (to_amount, "12345678.9", decimal.Decimal("12345678.90")),
    (to_amount, "1234567.9", decimal.Decimal("1234567.90")), (to_amount, "5.0", decimal.Decimal("5.00")),
    (to_amount, "1e2", None), (to_amount, "", None), (to_amount, "1,000", None), (to_amount, "99999999999.99", None),
    (parse_day, "2024-02-01", dt.date(2024, 2, 1)), (parse_day, "2024-2-1", None), (parse_day, "2024-02-30", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "Asia/Ho_Chi_Minh"])
def test_casts(spark, ansi, zone):
    old_ansi, old_zone = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[1],) for c in CASES], "v string")
        got = df.select(*[cast(F.lit(raw).cast("string")).alias(f"c{i}") for i, (cast, raw, _) in enumerate(CASES)]).first()
        for i, (_, raw, want) in enumerate(CASES):
            assert got[f"c{i}"] == want, (raw, got[f"c{i}"], want)
        epochs = spark.createDataFrame([(0,), (1700000000,), (-1,), (None,)], "e bigint")
        days = [r[0] for r in epochs.select(epoch_to_date("e")).collect()]
        assert days == [dt.date(1970, 1, 1), dt.date(2023, 11, 14), dt.date(1969, 12, 31), None]
        ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert ts.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_formatted_days_parse_back(spark):
    days = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(1969, 12, 31),), (None,)], "d date")
    rows = days.select("d", format_day("d").alias("text")).withColumn("back", parse_day("text")).collect()
    assert [r["text"] for r in rows] == ["2024-02-29", "1969-12-31", None]
    assert all(r["back"] == r["d"] for r in rows)
