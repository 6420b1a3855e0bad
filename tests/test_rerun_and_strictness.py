"""Jobs that run again over a store, and extracts that must not load."""

import datetime as dt

import pytest

from ledgerlake.functions.text import strip_ws
from ledgerlake.plans import extracts, staging
from ledgerlake.session import run_folder
from ledgerlake.sources import exports
from ledgerlake.sources.store import MartStore
from ledgerlake.sources.tables import SPECS


def _forget(store, *names):
    """As in a new process: the folders stay, the catalog doesn't know them."""
    for name in names:
        store.spark.sql(f"DROP TABLE IF EXISTS {store.table_name(name)}")


def test_upsert_keeps_rows_of_an_earlier_process(spark):
    store = MartStore(spark, run_folder(spark, "test_upsert"))
    staging.upsert(store, "t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    _forget(store, "t", "t__merged")
    staging.upsert(store, "t", spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), ["k"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_slices_of_an_earlier_process_are_read(spark):
    store = MartStore(spark, run_folder(spark, "test_slices"))
    rows = [(dt.date(2018, 1, 1), 1), (dt.date(2018, 1, 2), 2)]
    store.replace_slices("t", spark.createDataFrame(rows, "on_date date, v int"), "on_date")
    _forget(store, "t")
    assert sorted((r.on_date, r.v) for r in store.read("t").collect()) == rows


def test_slices_keyed_by_number_can_be_cleared(spark):
    store = MartStore(spark, run_folder(spark, "test_numbers"))
    empty = spark.createDataFrame([], "batch_id long, v int")
    assert store.replace_slices("t", empty, "batch_id", [3]) == 0
    assert store.read("t").count() == 0


def test_reload_without_usable_rows_keeps_the_old_table(spark):
    store = MartStore(spark, run_folder(spark, "test_reload"))
    rows = spark.createDataFrame([(1,)], "k int")
    assert staging.reload_postings(store, rows.limit(0)) == 0 and store.read("ft_posting_f").count() == 0
    assert staging.reload_postings(store, rows) == 1
    assert staging.reload_postings(store, rows.limit(0)) == 0 and store.read("ft_posting_f").count() == 1


def test_export_replaces_its_file(spark):
    folder = run_folder(spark, "test_export")
    for text in ("old", "new"):
        lines = spark.createDataFrame([("f101_201801.csv", 1, text)], "file_name string, line_no int, line string")
        exports.write_lines(spark, lines, folder)
    assert [r[0] for r in spark.read.text(f"{folder}/f101_201801.csv").collect()] == ["new"]


def test_non_breaking_spaces_are_trimmed(spark):
    assert spark.createDataFrame([("  KZT ",)], "t string").select(strip_ws("t")).first()[0] == "KZT"


def test_header_charset_comes_from_the_whole_file(spark, tmp_path):
    name = "extracts/2018-01-09/b0001/md_ledger_account_s.csv"
    rows = [(name, 1, "Ñ÷åò".encode("latin-1")), (name, 2, b"\x98")]  # 0x98 has no character in cp1251
    spark.createDataFrame(rows, "file_name string, line_no long, line binary").write.parquet(f"{tmp_path}/extract_lines.parquet")
    assert extracts.normalize_headers(spark, str(tmp_path)).first()["raw_name"] == "Ñ÷åò"


def test_upsert_leaves_files_of_other_keys(spark):
    store = MartStore(spark, run_folder(spark, "test_buckets"))
    staging.upsert(store, "t", spark.createDataFrame([(k, "old") for k in range(200)], "k int, v string"), ["k"])
    before = set(store.spark.table(store.table_name("t")).inputFiles())
    staging.upsert(store, "t", spark.createDataFrame([(7, "new"), (500, "new")], "k int, v string"), ["k"])
    after = set(spark.table(store.table_name("t")).inputFiles())
    assert len(before - after) <= 2 and len(before & after) >= staging.BUCKETS - 2
    assert {r["k"]: r["v"] for r in store.read("t").collect()} == {k: "old" for k in range(200)} | {7: "new", 500: "new"}


def test_a_bad_row_leaves_the_old_table(spark):
    store, spec = MartStore(spark, run_folder(spark, "test_checked")), SPECS["md_currency_d"]
    def rows(*codes):
        data = [(k, dt.date(2018, 1, 1) if code else None, None, code, "x") for k, code in enumerate(codes)]
        return spark.createDataFrame(data, spec.ddl())
    assert staging.write_checked(store, "t", rows("643", "840"), spec) == 2
    for bad, said in ((rows("643", "EURO"), "currency_code too_long: 1"), (rows(None, "1"), "data_actual_date not_null: 1"),
                      (rows("1").unionByName(rows("2")), "currency_rk,data_actual_date duplicate_key: 1")):
        with pytest.raises(staging.ConstraintError, match=said):
            staging.write_checked(store, "t", bad, spec)
    assert sorted(r["currency_code"] for r in store.read("t").collect()) == ["643", "840"]
    assert staging.write_checked(store, "t", rows(), spec) == 0 and store.read("t").count() == 0
