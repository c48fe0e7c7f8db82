"""Time keys read strictly as UTC, whatever the session zone."""

import pytest
from pyspark.sql import functions as F

from segmenter.functions import timekeys as TK

CASES = [
    ("hours", "2018082619", 120, "2018082119"),
    ("hours", "2024010100", 1, "2023123123"),
    ("days", "2024030100", 1, "2024022900"),
    ("mdays", "202401010005", 1, "202312310005"),
    ("path", "2023/12/31/23/50", 15, "2024/01/01/00/05"),
    ("path", "2024/01/01/00/05", -15, "2023/12/31/23/50"),
    ("days", "2018023119", 1, None),
    ("days", "2024031012\n", 1, None),
    ("days", "2024031012", 1, "2024030912"),
    ("hours", "2024031012", 24, "2024030912"),
]

FN = {
    "hours": TK.hour_key_hours_ago,
    "days": TK.hour_key_days_ago,
    "mdays": TK.minute_key_days_ago,
    "path": TK.minute_path_shift,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_shifts(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for kind, key, n, expected in CASES:
            got = spark.createDataFrame([(key,)], "k string").select(FN[kind](F.col("k"), n).alias("s")).first().s
            assert got == expected, (kind, key, zone)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_split_day_key(spark):
    row = spark.createDataFrame([("20180826",)], "k string").select(*TK.split_day_key(F.col("k"))).first()
    assert (row.year, row.month, row.day_of_month) == ("2018", "08", "26")


def test_hour_start(spark):
    row = spark.createDataFrame([("2024031002",)], "k string").select(TK.key_epoch_seconds(F.col("k")).alias("s")).first()
    assert row.s == 1710036000
