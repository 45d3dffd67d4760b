"""The parsing expressions accept exactly the forms they name."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shopmarts.functions import iso_timestamp, plain_decimal, stripped_amount, whole_text_date


def _check(spark, expression, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(expected)], "i int, s string")
    got = [r.v for r in df.select("i", expression(F.col("s")).alias("v")).orderBy("i").collect()]
    assert dict(zip(expected, got, strict=True)) == expected


def test_iso_timestamp(spark):
    ten = datetime(2024, 1, 5, 10)
    expected = {
        "2024-01-05 10:00:00": ten,
        "2024-01-05T10:00:00.123456+02:00": ten.replace(microsecond=123456),
        "2024-01-05": datetime(2024, 1, 5),
        " 2024-01-05 10:00 ": ten,
        "2024-01-05T10:00Z": ten,
    }
    bad = ["2024-01-05\n", "01/05/2024 10:00", "2024", "2024-02-30 10:00:00", "2024-01-05T25:00:00", "hired 2024-03-05", "n/a", "", None]
    _check(spark, iso_timestamp, expected | dict.fromkeys(bad))


def test_whole_text_date(spark):
    expected = {"2024-01-05": date(2024, 1, 5), "1/5/2024": date(2024, 1, 5), "05-Mar-2024": date(2024, 3, 5), "2024-01-05 10:00:00": date(2024, 1, 5)}
    _check(spark, whole_text_date, expected | dict.fromkeys(["1/5/2024\n", "2024-02-30", "2024-03-05 (start)", "unknown", None]))


def test_amounts(spark):
    plain = {"4.99": Decimal("4.99"), "-.5": Decimal("-0.50"), "1.005": Decimal("1.01")}
    _check(spark, plain_decimal, plain | dict.fromkeys(["4.99\n", "USD 4.99", "1,250.00", "free", "", None]))
    stripped = {"USD 4.99": Decimal("4.99"), "$1,234.56": Decimal("1234.56"), "(12.50)": Decimal("12.50"), "-$3.00": Decimal("-3.00")}
    _check(spark, stripped_amount, stripped | dict.fromkeys(["N/A", "", None]))
