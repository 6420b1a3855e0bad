"""Jobs over the small delivered tables, checked against brute-force
calculations and the reference SQL."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest
from ledgerlake.functions.accounts import ASSET
from ledgerlake.operators import ledger
from ledgerlake.plans.inputs import LedgerRun


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return LedgerRun(spark, sf_small)


def test_window_balances_equal_day_by_day(run):
    """The set-based running balance equals the plain daily recurrence."""
    cal = run.cal
    seed = {r.account_rk: (r.balance_out, r.balance_out_rub) for r in run.seed.collect()}
    turn = {(r.on_date, r.account_rk): r for r in run.turnover_in_range().collect()}
    active = defaultdict(dict)
    for r in run.spine.collect():
        active[r.on_date][r.account_rk] = r.char_type
    expected, prev = {}, {a: v for a, v in seed.items()}
    for d in cal.days():
        today = {}
        for acc, side in active[d].items():
            b, br = prev.get(acc, (Decimal(0), Decimal(0)))
            t = turn.get((d, acc))
            dd, cc, ddr, ccr = ((t.debet_amount, t.credit_amount, t.debet_amount_rub, t.credit_amount_rub)
                                if t else (0, 0, 0, 0))
            s = 1 if side == ASSET else -1
            today[acc] = (b + s * (dd - cc), br + s * (ddr - ccr))
            expected[(d, acc)] = today[acc]
        prev = today
    got = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in run.backfill.collect()}
    assert got == expected


def test_report_identity_and_keys(run):
    tb = run.trial_balance().collect()
    keys = [(r.to_date, r.chapter, r.ledger_account, r.characteristic) for r in tb]
    assert len(keys) == len(set(keys))
    for r in tb:
        for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
            assert getattr(r, f"{m}_total") == getattr(r, f"{m}_rub") + getattr(r, f"{m}_val")


def test_sum_legs_preserves_totals(spark, run):
    legs = ledger.sum_legs(run.postings).groupBy().sum("credit_amount", "debet_amount").collect()[0]
    raw = run.postings.groupBy().sum("credit_amount", "debet_amount").collect()[0]
    assert (legs[0], legs[1]) == (raw[0], raw[1])


def _hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("ft_posting_f", "ft_balance_f", "md_account_d", "md_currency_d", "md_exchange_rate_d",
              "md_ledger_account_s", "etl_runs", "extract_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_report_reconciliation_covers_both_sides(spark, sf_small, run):
    from ledgerlake.plans import extracts
    rec = extracts.report_reconciliation(spark, sf_small).collect()
    statuses = {r.status for r in rec}
    assert statuses <= {"match", "differs", "only_delivered", "only_computed"}
    computed = run.trial_balance().count()
    assert sum(r.status != "only_delivered" for r in rec) == computed
    for r in rec:
        if r.status in ("match", "differs"):
            assert r.difference == r.delivered_total - r.computed_total
            assert (r.difference == 0) == (r.status == "match")


def _python_decode(lines):
    """Per file: charset by trying the codecs in order, and the decoded lines."""
    out = {}
    for name, rows in lines.items():
        for charset in ("utf-8", "cp1251", "latin-1"):
            try:
                text = {n: b.decode(charset) for n, b in rows.items()}
                break
            except UnicodeDecodeError:
                continue
        if 1 in text and text[1].startswith("\ufeff"):
            text[1] = text[1][1:]
        out[name] = (charset, {n: t[:-1] if t.endswith("\r") else t for n, t in text.items()})
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_extract_scan_matches_python_csv(spark, data_root, folder):
    """Charset detection, decoding and field splitting equal Python's codecs
    and csv module on every delivered extract file."""
    import csv
    from ledgerlake.plans import extracts
    raw = defaultdict(dict)
    sf_small = f"{data_root}/{folder}"
    for r in spark.read.parquet(f"{sf_small}/extract_lines.parquet").collect():
        raw[r.file_name][r.line_no] = bytes(r.line)
    decoded = _python_decode(raw)
    got_cs = {r.file_name: r.charset for r in extracts.csv_scan_encoding(spark, sf_small).collect()}
    assert got_cs == {f: cs for f, (cs, _) in decoded.items()}
    nulls = {"", "nan", "NaN", "NA", "N/A", "NULL", "null", "None"}
    want = set()
    for f, (_, text) in decoded.items():
        if not f.startswith("extracts/"):
            continue
        header = next(csv.reader([text[1]], delimiter=";"))
        for n, t in text.items():
            if n == 1:
                continue
            fields = next(csv.reader([t], delimiter=";")) if t else [""]
            for i, h in enumerate(header):
                v = fields[i] if i < len(fields) else None
                want.add((f, n, i + 1, h.strip(), None if v in nulls else v))
    got = {tuple(r) for r in extracts.csv_scan(spark, sf_small).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_import_report_matches_python_validation(spark, data_root, folder):
    """The copy table holds the rows of the last fully valid exchange file."""
    import re
    from ledgerlake.operators.report import REPORT_COLUMNS
    from ledgerlake.plans import extracts
    data = f"{data_root}/{folder}"
    files = defaultdict(dict)
    for r in spark.read.parquet(f"{data}/extract_lines.parquet").collect():
        if r.file_name.startswith("exchange/"):
            files[r.file_name][r.line_no] = bytes(r.line).decode("utf-8")
    dec = re.compile(r"-?[0-9]{1,15}(\.[0-9]{1,8})?")
    iso = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

    def parse(lines):
        if lines.get(1) != ",".join(REPORT_COLUMNS):
            return None
        rows, keys = [], set()
        for n in sorted(k for k in lines if k > 1):
            f = lines[n].split(",")
            if len(f) != 17 or any(v == "" for v in f):
                return None
            try:
                dates = [dt.date.fromisoformat(v) for v in f[:2] if iso.fullmatch(v)]
            except ValueError:
                return None
            if len(dates) != 2 or not all(dec.fullmatch(v) for v in f[5:]):
                return None
            key = (dates[1], f[3], f[4])
            if key in keys:
                return None
            keys.add(key)
            rows.append((*dates, f[2], f[3], f[4], *[Decimal(v) for v in f[5:]]))
        return rows

    last = None
    for name in sorted(files):
        parsed = parse(files[name])
        if parsed is not None:
            last = parsed
    got = Counter(tuple(r) for r in extracts.import_report(spark, data).collect())
    assert got == Counter(last or [])
