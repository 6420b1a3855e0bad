import datetime as dt

from ledgerlake.session import run_folder
from ledgerlake.sources.runlog import RunLog
from ledgerlake.sources.store import MartStore
from ledgerlake.sources.tables import SPECS

def J(d):
    return dt.date(2018, 1, d)



def test_replace_slices_clears_empty_dates(spark):
    s = MartStore(spark, run_folder(spark, "test_store"))
    a = spark.createDataFrame([(J(1), 1), (J(2), 2), (J(3), 3)], "on_date date, v int")
    assert s.replace_slices("t", a, "on_date") == 3
    b = spark.createDataFrame([(J(2), 20)], "on_date date, v int")
    for _ in range(2):
        s.replace_slices("t", b, "on_date", [J(2), J(3)])
        assert sorted((r.on_date, r.v) for r in s.read("t").collect()) == [(J(1), 1), (J(2), 20)]


def test_insert_if_absent_keeps_existing_values(spark):
    s = MartStore(spark, run_folder(spark, "test_store"))
    s.overwrite("t", spark.createDataFrame([(1, "old")], "k int, v string"))
    incoming = spark.createDataFrame([(1, "new"), (2, "new")], "k int, v string")
    assert s.insert_if_absent("t", incoming, ["k"]) == 1
    assert s.insert_if_absent("t", incoming, ["k"]) == 0
    assert sorted(tuple(r) for r in s.read("t").collect()) == [(1, "old"), (2, "new")]


def test_run_log_records_failure_and_reraises(spark):
    log = RunLog(MartStore(spark, run_folder(spark, "test_log")))
    with log.runs("dag", "ok_task", ["a"]) as counts:
        counts["a"] = 3
    try:
        with log.runs("dag", "bad_task", ["b"]):
            raise ValueError("boom")
    except ValueError:
        pass
    else:
        raise AssertionError("error was swallowed")
    got = {r.note if r.status == "SUCCESS" else r.task_id: (r.status, r.rows_loaded) for r in log.state().collect()}
    assert got["a"] == ("SUCCESS", 3)
    assert got["bad_task"][0] == "FAILED"


def test_staging_tables_hold_exact_amounts():
    ddl = {t: s.exact_ddl() for t, s in SPECS.items()}
    assert not any("double" in d for d in ddl.values())
    assert "balance_out decimal(18,2)" in ddl["ft_balance_f"] and "reduced_cource decimal(18,8)" in ddl["md_exchange_rate_d"]
