"""The turnover mart kept from landed posting files."""

import datetime as dt

import pytest

from ledgerlake.operators import ledger
from ledgerlake.session import run_folder
from ledgerlake.sources.store import MartStore
from ledgerlake.streaming.postings import RAW_POSTING_SCHEMA, PostingTurnoverStream

D2, D3 = dt.date(2018, 1, 2), dt.date(2018, 1, 3)


def _stream(spark, name, files_per_trigger=1):
    folder = run_folder(spark, name)
    accounts = spark.createDataFrame(
        [(dt.date(2018, 1, 1), None, a, "40817", "А", 1, "810") for a in (1, 2)],
        "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, char_type string, currency_rk bigint, currency_code string")
    rates = spark.createDataFrame([(1, D2, 1)], "currency_rk bigint, on_date date, rate int")
    store = MartStore(spark, f"{folder}/store")
    return PostingTurnoverStream(spark, f"{folder}/landing/*", store, f"{folder}/checkpoint", accounts, rates, files_per_trigger), f"{folder}/landing"


def _land(spark, folder, file, *postings):
    rows = [(day, 1, 2, amount, amount, file, i) for i, (day, amount) in enumerate(postings)]
    spark.createDataFrame(rows, RAW_POSTING_SCHEMA).coalesce(1).write.parquet(f"{folder}/{file}")


def _credits(stream):
    return {(r["on_date"], int(r["credit_amount"])) for r in stream.turnover().where("account_rk = 1").collect()}


def test_many_files_rewrite_a_date_once(spark, monkeypatch):
    stream, landing = _stream(spark, "test_stream")
    for i in range(3):
        _land(spark, landing, f"f{i}", ("02-01-2018", 10.0 + i))
    written, replace = [], MartStore.replace_slices
    monkeypatch.setattr(MartStore, "replace_slices", lambda self, name, *a, **b: written.append(name) or replace(self, name, *a, **b))
    stream.run_available()
    assert written.count("leg_sums") == 3 and written.count("dm_account_turnover_f") == 1
    _land(spark, landing, "f3", ("02-01-2018", 1.0), ("03-01-2018", 5.0))
    stream.run_available()
    assert _credits(stream) == {(D2, 34), (D3, 5)} and written.count("dm_account_turnover_f") == 2
    stream.run_available()  # nothing has landed since
    assert written.count("dm_account_turnover_f") == 2


def test_a_stopped_run_is_made_up_for(spark, monkeypatch):
    stream, landing = _stream(spark, "test_stream_stop")
    _land(spark, landing, "f0", ("02-01-2018", 10.0))

    def stop(*_, **__):
        raise OSError("storage is full")
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(ledger, "turnover_of_sums", stop)
        stream.run_available()
    _land(spark, landing, "f1", ("03-01-2018", 5.0))
    stream.run_available()
    assert _credits(stream) == {(D2, 10), (D3, 5)}
