"""Statements, timelines, ages of balances and balances between dates, against plain Python over a made-up ledger."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import ledger, periods, temporal

LO, HI = dt.date(2018, 1, 1), dt.date(2018, 3, 31)
DAY = dt.timedelta(days=1)
ENDS = [dt.date(2018, 1, 31), dt.date(2018, 2, 28), HI]


@pytest.fixture(scope="module")
def made_up(spark):
    rng = random.Random(11)
    versions, seen = [], set()
    for account in range(1, 13):
        for _ in range(rng.randrange(1, 5)):
            start = LO + rng.randrange(-20, 70) * DAY
            end = rng.choice([None, dt.date(2999, 12, 31), start + rng.randrange(-2, 60) * DAY])
            if (account, start) not in seen:
                seen.add((account, start))
                versions.append((start, end, account, f"3010{rng.randrange(2)}{account:015}", rng.choice("АП"), 1, "810"))
    versions.append((dt.date(2010, 1, 1), None, 99, "20202810000000000099", "А", 1, "810"))
    postings = [(LO + rng.randrange(90) * DAY, rng.randrange(1, 14), rng.choice([99, rng.randrange(1, 14)]),
                 rng.choice([None, D(rng.randrange(9000)) / 100]), D(rng.randrange(9000)) / 100, f"f{rng.randrange(3)}", line)
                for line in range(1500)]
    opening = [(LO - DAY, a, D(rng.randrange(-500, 9000)), D(rng.randrange(-500, 9000))) for a in range(1, 12)]
    frame = spark.createDataFrame
    tables = dict(
        accounts=frame(versions, "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
                                 "char_type string, currency_rk bigint, currency_code string"),
        postings=frame(postings, "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(18,2), "
                                 "debet_amount decimal(18,2), extract_file string, line_no bigint"),
        opening=frame(opening, "on_date date, account_rk bigint, balance_out decimal(18,2), balance_out_rub decimal(18,2)"),
        rates=frame([], "currency_rk bigint, on_date date, rate decimal(18,8)"))
    tables["balances"] = ledger.running_balances(
        tables["accounts"], ledger.daily_turnover(tables["postings"], tables["accounts"], tables["rates"]), tables["opening"], LO, HI).cache()
    return versions, postings, opening, tables


def _version(versions, account, day):
    valid = [v for v in versions if v[2] == account and v[0] <= day and (v[1] is None or v[1] >= day)]
    return max(valid, key=lambda v: v[0], default=None)


def test_timeline_shows_each_days_version(made_up):
    versions, _, _, t = made_up
    rows = temporal.timeline(t["accounts"]).collect()
    by_account = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["valid_from"]):
        by_account[r["account_rk"]].append(r)
    for account, mine in by_account.items():
        for a, b in zip(mine, mine[1:]):
            assert a["valid_to"] < b["valid_from"]
            assert a["valid_to"] + DAY < b["valid_from"] or tuple(a)[3:] != tuple(b)[3:]
        for day in [LO + k * DAY for k in range(-40, 200)] + [dt.date(2999, 12, 31), dt.date(3500, 1, 1)]:
            shown = [tuple(r)[3:] for r in mine if r["valid_from"] <= day and (r["valid_to"] is None or r["valid_to"] >= day)]
            version = _version(versions, account, day)
            assert shown == ([version[3:]] if version else [])


def test_balances_between_dates_equal_daily_ones(made_up):
    _, _, _, t = made_up
    dates = [dt.date(2018, 1, 10), *ENDS]
    spans = periods.with_spans(t["accounts"], LO, HI)
    moves = periods.moves_between(t["postings"], spans, t["rates"], dates)
    got = periods.balances_on(moves, spans, t["opening"], dates, LO)
    want = t["balances"].where(F.col("on_date").isin(*dates)).select("on_date", "account_rk", "balance_out_rub")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_balances_between_dates_in_account_currency(made_up):
    _, _, _, t = made_up
    spans = periods.with_spans(t["accounts"], LO, HI)
    moves = periods.moves_of_sums(ledger.sum_legs(t["postings"]), spans, t["rates"], ENDS, in_currency=True)
    got = periods.balances_on(moves, spans, t["opening"], ENDS, LO)
    want = t["balances"].where(F.col("on_date").isin(*ENDS)).select(*ledger.BALANCE_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ages_of_balances(made_up):
    _, _, opening, t = made_up
    start = {a: b for _, a, b, _ in opening}
    balances = {(r["account_rk"], r["on_date"]): r["balance_out"] for r in t["balances"].collect()}
    want = set()
    for (account, end), balance in balances.items():
        left, day, parts = balance, end, defaultdict(D)
        while end in ENDS and left > 0 and (account, day) in balances:
            before = balances.get((account, day - DAY), start.get(account, D(0)) if day == LO else D(0))
            taken = min(left, max(balances[account, day] - before, D(0)))
            parts[day.replace(day=1)] += taken
            left, day = left - taken, day - DAY
        if end in ENDS and left > 0:
            parts[dt.date(2017, 12, 1)] += left
        want |= {(end, account, month, amount) for month, amount in parts.items() if amount > 0}
    got = ledger.balance_ages(t["balances"], t["opening"], ENDS, LO)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_correspondence(made_up):
    versions, postings, _, t = made_up
    rates = t["accounts"].sparkSession.createDataFrame([(1, LO + k * DAY, D("1.00500000")) for k in range(90)], t["rates"].schema)
    want = defaultdict(lambda: [0, D(0), D(0)])
    for day, credit, debit, credited, debited, _, _ in postings:
        sides = _version(versions, debit, day), _version(versions, credit, day)
        if all(sides):
            row = want[day.replace(day=1), sides[0][3][:5], sides[1][3][:5]]
            row[:] = row[0] + 1, row[1] + debited * D("1.005"), row[2] + (credited or 0) * D("1.005")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ledger.correspondence(t["postings"], t["accounts"], rates).collect()}
    assert got == {k: (n, *(x.quantize(D("0.01"), "ROUND_HALF_UP") for x in sums)) for k, (n, *sums) in want.items()}


def test_rates_are_looked_up_on_any_date(spark):
    rates = spark.createDataFrame([(dt.date(2016, 1, 1), dt.date(2016, 1, 9), 2, D("50")), (dt.date(2016, 1, 5), None, 2, None),
                                   (dt.date(2016, 1, 7), dt.date(2016, 1, 7), 2, D("70"))],
                                  "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(18,8)")
    days = {dt.date(2015, 12, 31): 1, dt.date(2016, 1, 4): 50, dt.date(2016, 1, 6): 1, dt.date(2016, 1, 7): 70, dt.date(2020, 1, 1): 1}
    rows = spark.createDataFrame([*[(d, 2) for d in days], (dt.date(2016, 1, 4), None)], "on_date date, currency_rk bigint")
    got = {(r["on_date"], r["currency_rk"]): r["rate"] for r in temporal.attach_valid_rate(rows, rates).collect()}
    assert got == {(d, 2): rate for d, rate in days.items()} | {(dt.date(2016, 1, 4), None): 1}
