import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import (clean_code, convert_to_roubles, parse_day_first, report_period_columns,
                                  signed_movement, snake_case)
from ledgerlake.functions.money import exact_sum


def test_day_first_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["1.2.2018", "31.02.2018", "01.02.18", "2018-03-05", "nan", None,
                                               "05.01.2018", " 5.1.2018", "5.1.2018\n"]], "s string")
    got = [r[0] for r in df.select(parse_day_first("s", ".")).collect()]
    assert got == [dt.date(2018, 2, 1), None, None, None, None, None, dt.date(2018, 1, 5), None, None]
    dash = spark.createDataFrame([("5-1-2018",), ("30-02-2018",), ("05/03/2018",)], "s string")
    assert [r[0] for r in dash.select(parse_day_first("s", "-")).collect()] == [dt.date(2018, 1, 5), None, None]


def test_clean_code_and_headers(spark):
    df = spark.createDataFrame([(" USDX ",), ("   ",), (None,), ("036",), ("EURO",)], "s string")
    assert [r[0] for r in df.select(clean_code("s", 3)).collect()] == ["USD", None, None, "036", "EUR"]
    h = spark.createDataFrame([(" On-Date ",), ("ACCOUNT RK",), ("oper_date",)], "s string")
    names = [r[0] for r in h.select(snake_case("s")).collect()]
    assert names == ["on_date", "account_rk", "oper_date"]
    again = h.select(snake_case(snake_case("s"))).collect()
    assert [r[0] for r in again] == names


def test_conversion_rounds_once_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.0049996")), (Decimal("-1.00"), Decimal("1.005")),
                                (Decimal("0.01"), Decimal("60.5")), (Decimal("7.00"), None)],
                               "a decimal(18,2), r decimal(18,8)")
    got = [r[0] for r in df.select(convert_to_roubles("a", "r")).collect()]
    assert got == [Decimal("0.00"), Decimal("-1.01"), Decimal("0.61"), Decimal("7.00")]


def test_signed_movement_latin_a_is_liability(spark):
    df = spark.createDataFrame([("А", Decimal("5"), Decimal("2")), ("A", Decimal("5"), Decimal("2")),
                                ("П", Decimal("5"), None)], "s string, d decimal(18,2), c decimal(18,2)")
    got = [r[0] for r in df.select(signed_movement("s", "d", "c")).collect()]
    assert got == [Decimal("3.00"), Decimal("-3.00"), Decimal("-5.00")]


def test_report_period(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 1),), (dt.date(2020, 3, 1),), (dt.date(2018, 1, 4),)], "x date")
    cols = report_period_columns("x")
    got = [tuple(r) for r in df.select(cols["from_date"], cols["to_date"], cols["prev_date"]).collect()]
    assert got == [(dt.date(2017, 12, 1), dt.date(2017, 12, 31), dt.date(2017, 11, 30)),
                   (dt.date(2020, 2, 1), dt.date(2020, 2, 29), dt.date(2020, 1, 31)),
                   (dt.date(2018, 1, 1), dt.date(2018, 1, 3), dt.date(2017, 12, 31))]


def test_sums_are_exact_beyond_whole_numbers(spark):
    top = Decimal("9999999999999999.99")
    rows = [("large", top)] * 20 + [("negative", -top)] * 20 + [("mixed", x) for x in (Decimal("-0.01"), Decimal("0.03"), None)] + [("none", None)]
    df = spark.createDataFrame(rows, "k string, a decimal(18,2)").repartition(3)
    got = df.groupBy("k").agg(exact_sum("a").alias("total"))
    assert dict(map(tuple, got.collect())) == {"large": top * 20, "negative": -top * 20, "mixed": Decimal("0.02"), "none": None}
    # Decimals of this width are slow to add.
    assert "sum(a" not in got._jdf.queryExecution().optimizedPlan().toString()
