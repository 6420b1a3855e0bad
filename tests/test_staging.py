import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import staging

POSTING = ("oper_date string, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, "
           "debet_amount double, extract_file string, line_no bigint")


def test_drop_all_copies_removes_every_copy(spark):
    rows = [("1-1-2018", 1, 2, 1.0, 1.0, "f1", 2), ("1-1-2018", 1, 2, 1.0, 1.0, "f1", 3),
            ("1-1-2018", 1, 2, None, 1.0, "f1", 4), ("1-1-2018", 1, 2, None, 1.0, "f1", 5),
            ("01-01-2018", 1, 2, 1.0, 1.0, "f1", 6), ("1-1-2018", 1, 2, 1.0, 1.0, "f2", 2)]
    df = spark.createDataFrame(rows, POSTING)
    kept = sorted((r.extract_file, r.line_no) for r in staging.drop_all_copies(df).collect())
    assert kept == [("f1", 6), ("f2", 2)]
    dropped = {r[0]: r[1] for r in staging.duplicates_dropped(df).collect()}
    assert dropped == {"f1": 4, "f2": 0}
    again = staging.drop_all_copies(staging.drop_all_copies(df))
    assert again.count() == 2


def test_stage_postings_rounds_and_filters(spark):
    rows = [("5-1-2018", 1, 2, 0.605, 10.0, "f", 2), ("30-02-2018", 1, 2, 1.0, 1.0, "f", 3),
            ("nan", 1, 2, 1.0, 1.0, "f", 4), ("6-1-2018", 1, 2, None, 2.5, "f", 5)]
    got = sorted(tuple(r) for r in staging.stage_postings(spark.createDataFrame(rows, POSTING)).collect())
    assert got == [(dt.date(2018, 1, 5), 1, 2, Decimal("0.61"), Decimal("10.00"), "f", 2),
                   (dt.date(2018, 1, 6), 1, 2, None, Decimal("2.50"), "f", 5)]


def test_filters_on_posting_dates_do_not_read_them_again(spark):
    rows = [("5-1-2018", 1, 2, 1.0, 1.0, "f", 2), ("6-2-2018", 1, 2, 1.0, 1.0, "f", 3)]
    staged = staging.stage_postings(spark.createDataFrame(rows, POSTING))
    january = staged.where(F.col("oper_date").between(dt.date(2018, 1, 1), dt.date(2018, 1, 31)))
    assert [r.line_no for r in january.collect()] == [2]
    assert january._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_last_delivered_line_wins(spark):
    schema = ("data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
              "char_type string, currency_rk bigint, currency_code string, extract_file string, line_no bigint")
    d = dt.date(2018, 1, 1)
    rows = [(d, None, 7, "30102810000000000007", "А", 1, "810", "md_account_d_20180101_b0001.csv", 9),
            (d, None, 7, "30102840000000000007", "A", 2, "840", "md_account_d_20180201_b0001.csv", 2),
            (d, None, 8, "30102810000000000008", "П", 1, "810", "md_account_d_20180101_b0001.csv", 3),
            (d, None, 8, "30102810000000000008", "П", 1, "036", "md_account_d_20180101_b0001.csv", 4)]
    got = {r.account_rk: (r.char_type, r.currency_code) for r in
           staging.stage_accounts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {7: ("A", "840"), 8: ("П", "036")}


def test_stage_currencies_cleans_codes(spark):
    schema = ("currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, "
              "code_iso_char string, extract_file string, line_no bigint")
    d = dt.date(2018, 1, 1)
    rows = [(30, d, None, "398", " KZT ", "f", 2), (31, d, None, "933", "BYNX", "f", 3),
            (32, d, None, "980", "   ", "f", 4), (26, d, None, "36", "AUD", "f", 5)]
    got = {r.currency_rk: (r.currency_code, r.code_iso_char)
           for r in staging.stage_currencies(spark.createDataFrame(rows, schema)).collect()}
    assert got == {30: ("398", "KZT"), 31: ("933", "BYN"), 32: ("980", None), 26: ("36", "AUD")}
