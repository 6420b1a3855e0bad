"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
delivered tables registered as views under their own names.  Tests compare
the Spark jobs with these statements."""

from __future__ import annotations

from ledgerlake.sources.tables import SPECS

# Usable postings: every row with a twin (equal but for line_no) removed,
# strict D-M-YYYY dates, amounts as cents rounded half-up from their text.
STAGED_POSTINGS = r"""
SELECT CAST(try_strptime(oper_date, '%d-%m-%Y') AS DATE) AS oper_date, credit_account_rk, debet_account_rk,
       CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(18,2)) AS credit_amount,
       CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(18,2)) AS debet_amount, extract_file, line_no
FROM (SELECT *, count(*) OVER (PARTITION BY oper_date, credit_account_rk, debet_account_rk, credit_amount,
                                            debet_amount, extract_file) AS n
      FROM ft_posting_f) p
WHERE n = 1 AND regexp_full_match(oper_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
  AND try_strptime(oper_date, '%d-%m-%Y') IS NOT NULL
"""

# Account versions: twins removed, then the last delivered line per key.
STAGED_ACCOUNTS = r"""
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk
                                   ORDER BY extract_file DESC, line_no DESC) AS rn
      FROM (SELECT *, count(*) OVER (PARTITION BY data_actual_date, data_actual_end_date, account_rk,
                                     account_number, char_type, currency_rk, currency_code, extract_file) AS n
            FROM md_account_d) t
      WHERE n = 1) u
WHERE rn = 1
"""

# Balance snapshots: twins removed, strict D.M.YYYY dates, last line per key.
STAGED_BALANCES = r"""
SELECT on_date, account_rk, currency_rk, balance_out
FROM (SELECT CAST(try_strptime(on_date, '%d.%m.%Y') AS DATE) AS on_date, account_rk, currency_rk,
             CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(18,2)) AS balance_out,
             row_number() OVER (PARTITION BY try_strptime(on_date, '%d.%m.%Y'), account_rk
                                ORDER BY extract_file DESC, line_no DESC) AS rn
      FROM (SELECT *, count(*) OVER (PARTITION BY on_date, account_rk, currency_rk, balance_out, extract_file) AS n
            FROM ft_balance_f) t
      WHERE n = 1 AND regexp_full_match(on_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
        AND try_strptime(on_date, '%d.%m.%Y') IS NOT NULL) u
WHERE rn = 1
"""

# Balances whose account has no version at all.
ORPHAN_BALANCES = f"""
SELECT b.on_date, b.account_rk, b.currency_rk, b.balance_out
FROM ({STAGED_BALANCES}) b
WHERE NOT EXISTS (SELECT 1 FROM ({STAGED_ACCOUNTS}) a WHERE a.account_rk = b.account_rk)
"""

# Postings delivered after their operation date, by day and delivery day.
LATE_POSTINGS = f"""
SELECT oper_date, delivered_on, CAST(delivered_on - oper_date AS INTEGER) AS lag_days,
       count(*) AS postings, coalesce(sum(debet_amount), 0) AS debet_total
FROM (SELECT *, CAST(strptime(regexp_extract(extract_file, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS delivered_on
      FROM ({STAGED_POSTINGS}) s) p
WHERE delivered_on > oper_date
GROUP BY oper_date, delivered_on
"""

# Postings, distinct debit and credit accounts and debit value per day.
DAILY_POSTING_VOLUME = f"""
SELECT oper_date, count(*) AS postings, count(DISTINCT debet_account_rk) AS debit_accounts,
       count(DISTINCT credit_account_rk) AS credit_accounts, coalesce(sum(debet_amount), 0) AS debet_total
FROM ({STAGED_POSTINGS}) s
GROUP BY oper_date
"""

# Legs summed per account and day.
SUM_LEGS = f"""
SELECT on_date, account_rk, coalesce(sum(c), 0) AS credit_amount, coalesce(sum(d), 0) AS debet_amount,
       count(*) AS legs
FROM (SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS c, 0 AS d FROM ({STAGED_POSTINGS}) s
      UNION ALL
      SELECT oper_date, debet_account_rk, 0, debet_amount FROM ({STAGED_POSTINGS}) s) legs
GROUP BY on_date, account_rk
"""


# Rate intervals: twins removed, last delivered line per (start, currency).
STAGED_RATES = r"""
SELECT data_actual_date, data_actual_end_date, currency_rk,
       CAST(CAST(reduced_cource AS VARCHAR) AS DECIMAL(18,8)) AS reduced_cource, code_iso_num
FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk
                                   ORDER BY extract_file DESC, line_no DESC) AS rn
      FROM (SELECT *, count(*) OVER (PARTITION BY data_actual_date, data_actual_end_date, currency_rk,
                                                  reduced_cource, code_iso_num, extract_file) AS n
            FROM md_exchange_rate_d) t
      WHERE n = 1) u
WHERE rn = 1
"""

# Currency versions with trimmed, three-character codes (blank becomes NULL).
STAGED_CURRENCIES = r"""
SELECT currency_rk, data_actual_date, data_actual_end_date, currency_code, code_iso_char
FROM (SELECT currency_rk, data_actual_date, data_actual_end_date,
             nullif(substring(regexp_replace(currency_code, '^\s+|\s+$', '', 'g'), 1, 3), '') AS currency_code,
             nullif(substring(regexp_replace(code_iso_char, '^\s+|\s+$', '', 'g'), 1, 3), '') AS code_iso_char,
             row_number() OVER (PARTITION BY currency_rk, data_actual_date ORDER BY extract_file DESC, line_no DESC) AS rn
      FROM (SELECT *, count(*) OVER (PARTITION BY currency_rk, data_actual_date, data_actual_end_date,
                                                  currency_code, code_iso_char, extract_file) AS n
            FROM md_currency_d) t
      WHERE n = 1) u
WHERE rn = 1
"""

# Chart of accounts: twins removed, last delivered line per (ledger, start).
STAGED_CHART = r"""
SELECT chapter, chapter_name, section_number, section_name, subsection_name, ledger1_account,
       ledger1_account_name, ledger_account, ledger_account_name, characteristic, start_date, end_date
FROM (SELECT *, row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY extract_file DESC, line_no DESC) AS rn
      FROM (SELECT *, count(*) OVER (PARTITION BY chapter, chapter_name, section_number, section_name,
                                     subsection_name, ledger1_account, ledger1_account_name, ledger_account,
                                     ledger_account_name, characteristic, start_date, end_date, extract_file) AS n
            FROM md_ledger_account_s) t
      WHERE n = 1) u
WHERE rn = 1
"""

# One rate per currency and day: the latest-starting valid row, else 1.
RATE_TABLE = f"""
WITH r AS ({STAGED_RATES}), c AS ({STAGED_CURRENCIES}),
keys AS (SELECT currency_rk FROM r UNION SELECT currency_rk FROM c),
days AS (SELECT CAST(d AS DATE) AS on_date
         FROM generate_series(TIMESTAMP '2017-12-31', TIMESTAMP '2018-06-30', INTERVAL 1 DAY) t(d)),
grid AS (SELECT k.currency_rk, d.on_date FROM keys k CROSS JOIN days d),
cand AS (SELECT g.currency_rk, g.on_date, r.data_actual_date, r.reduced_cource,
                count(*) OVER (PARTITION BY g.currency_rk, g.on_date) AS rows_valid,
                row_number() OVER (PARTITION BY g.currency_rk, g.on_date ORDER BY r.data_actual_date DESC) AS rn
         FROM grid g JOIN r ON r.currency_rk = g.currency_rk AND r.data_actual_date <= g.on_date
                           AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= g.on_date))
SELECT g.currency_rk, g.on_date, CAST(coalesce(c.reduced_cource, 1) AS DECIMAL(18,8)) AS rate,
       c.reduced_cource IS NULL AS is_default, coalesce(c.rows_valid, 0) AS rows_valid,
       c.data_actual_date AS chosen_start
FROM grid g LEFT JOIN cand c ON c.currency_rk = g.currency_rk AND c.on_date = g.on_date AND c.rn = 1
"""

# Account versions valid on each day of the range (latest start wins).
ACCOUNT_DAY_SPINE = f"""
WITH a AS ({STAGED_ACCOUNTS}),
days AS (SELECT CAST(d AS DATE) AS on_date
         FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-06-30', INTERVAL 1 DAY) t(d)),
v AS (SELECT d.on_date, a.account_rk, a.data_actual_date AS version_date, a.char_type, a.currency_rk,
             row_number() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
      FROM days d JOIN a ON a.data_actual_date <= d.on_date
                        AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= d.on_date))
SELECT on_date, account_rk, version_date, char_type, currency_rk FROM v WHERE rn = 1
"""

# Legs summed per account-day, kept where the account has a version, then
# converted at that version's rate and rounded once.
DAILY_TURNOVER = f"""
WITH p AS ({STAGED_POSTINGS}), a AS ({STAGED_ACCOUNTS}), rt AS ({RATE_TABLE}),
legs AS (SELECT oper_date AS on_date, credit_account_rk AS account_rk,
                coalesce(credit_amount, 0) AS c, CAST(0 AS DECIMAL(18,2)) AS d FROM p
         UNION ALL
         SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(18,2)), coalesce(debet_amount, 0) FROM p),
s AS (SELECT on_date, account_rk, CAST(sum(c) AS DECIMAL(18,2)) AS c, CAST(sum(d) AS DECIMAL(18,2)) AS d
      FROM legs GROUP BY on_date, account_rk),
v AS (SELECT s.*, a.currency_rk,
             row_number() OVER (PARTITION BY s.on_date, s.account_rk ORDER BY a.data_actual_date DESC) AS rn
      FROM s JOIN a ON a.account_rk = s.account_rk AND a.data_actual_date <= s.on_date
                   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= s.on_date))
SELECT v.on_date, v.account_rk, v.c AS credit_amount,
       CAST(CAST(v.c AS DECIMAL(28,2)) * coalesce(rt.rate, 1) AS DECIMAL(18,2)) AS credit_amount_rub,
       v.d AS debet_amount, CAST(CAST(v.d AS DECIMAL(28,2)) * coalesce(rt.rate, 1) AS DECIMAL(18,2)) AS debet_amount_rub
FROM v LEFT JOIN rt ON rt.currency_rk = v.currency_rk AND rt.on_date = v.on_date
WHERE v.rn = 1
"""

# Opening balances of known accounts in the currency of the version valid on
# the snapshot day, else of the earliest version.
SEED_BALANCES = f"""
WITH b AS ({STAGED_BALANCES}), a AS ({STAGED_ACCOUNTS}), rt AS ({RATE_TABLE}),
v AS (SELECT account_rk, currency_rk,
             row_number() OVER (PARTITION BY account_rk ORDER BY
               CASE WHEN data_actual_date <= DATE '2017-12-31'
                         AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2017-12-31')
                    THEN 0 ELSE 1 END,
               CASE WHEN data_actual_date <= DATE '2017-12-31'
                         AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2017-12-31')
                    THEN data_actual_date END DESC NULLS LAST,
               data_actual_date) AS rn
      FROM a)
SELECT b.on_date, b.account_rk, coalesce(b.balance_out, 0) AS balance_out,
       CAST(CAST(coalesce(b.balance_out, 0) AS DECIMAL(28,2)) * coalesce(rt.rate, 1) AS DECIMAL(18,2)) AS balance_out_rub
FROM b JOIN v ON v.account_rk = b.account_rk AND v.rn = 1
LEFT JOIN rt ON rt.currency_rk = v.currency_rk AND rt.on_date = b.on_date
WHERE b.on_date = DATE '2017-12-31'
"""

# Snapshot balances in roubles at their own currency's rate on their date.
CONVERT_CURRENCY = f"""
WITH rt AS ({RATE_TABLE})
SELECT b.on_date, b.account_rk, b.currency_rk, b.balance_out,
       CAST(CAST(b.balance_out AS DECIMAL(28,2)) * coalesce(rt.rate, 1) AS DECIMAL(18,2)) AS balance_out_rub
FROM ({STAGED_BALANCES}) b LEFT JOIN rt ON rt.currency_rk = b.currency_rk AND rt.on_date = b.on_date
"""

VALID_AT = f"""
SELECT * FROM ({STAGED_ACCOUNTS}) a
WHERE data_actual_date <= DATE '2018-03-31' AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-03-31')
"""

VALID_DURING = f"""
SELECT * FROM ({STAGED_ACCOUNTS}) a
WHERE data_actual_date <= DATE '2018-03-31' AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-03-01')
"""

LATEST_VERSION = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
               FROM ({STAGED_ACCOUNTS}) a) t WHERE rn = 1
"""

CLASSIFY_ACCOUNT = f"""
SELECT data_actual_date, account_rk, substring(account_number, 1, 5) AS ledger_account,
       coalesce(currency_code IN ('810', '643'), false) AS is_rub
FROM ({STAGED_ACCOUNTS}) a
"""

LEDGER_PREFIX_JOIN = f"""
SELECT a.account_rk, a.data_actual_date, substring(a.account_number, 1, 5) AS ledger_account,
       c.start_date AS chart_start_date, c.chapter
FROM ({STAGED_ACCOUNTS}) a JOIN ({STAGED_CHART}) c ON CAST(c.ledger_account AS VARCHAR) = substring(a.account_number, 1, 5)
"""

UNMAPPED_ACCOUNTS = f"""
SELECT a.account_rk, a.data_actual_date, substring(a.account_number, 1, 5) AS ledger_account
FROM ({STAGED_ACCOUNTS}) a
WHERE NOT EXISTS (SELECT 1 FROM ({STAGED_CHART}) c
                  WHERE CAST(c.ledger_account AS VARCHAR) = substring(a.account_number, 1, 5))
"""

DATE_SLICE = f"""
SELECT * FROM ({STAGED_POSTINGS}) p WHERE oper_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31'
"""

REPORT_PERIOD = f"""
SELECT report_on, CAST(date_trunc('month', report_on - 1) AS DATE) AS from_date,
       CAST(report_on - 1 AS DATE) AS to_date, CAST(date_trunc('month', report_on - 1) - INTERVAL 1 DAY AS DATE) AS prev_date
FROM (SELECT DISTINCT oper_date AS report_on FROM ({STAGED_POSTINGS}) p) t
"""

RATE_OVERLAPS = f"""
SELECT currency_rk, on_date, rows_valid, chosen_start FROM ({RATE_TABLE}) t WHERE rows_valid >= 2
"""

POSTING_LEGS = f"""
SELECT extract_file, line_no, 'credit' AS side, oper_date, credit_account_rk AS account_rk,
       credit_amount, CAST(0 AS DECIMAL(18,2)) AS debet_amount FROM ({STAGED_POSTINGS}) p
UNION ALL
SELECT extract_file, line_no, 'debit', oper_date, debet_account_rk, CAST(0 AS DECIMAL(18,2)), debet_amount
FROM ({STAGED_POSTINGS}) p
"""

PERIOD_TURNOVER = f"""
SELECT CAST(date_trunc('month', on_date) AS DATE) AS from_date, account_rk,
       sum(debet_amount_rub) AS debet_rub, sum(credit_amount_rub) AS credit_rub
FROM ({DAILY_TURNOVER}) t
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_TURNOVER = f"""
SELECT from_date, CAST(rank AS INTEGER) AS rank, account_rk, debet_rub
FROM (SELECT *, row_number() OVER (PARTITION BY from_date ORDER BY debet_rub DESC, account_rk) AS rank
      FROM ({PERIOD_TURNOVER}) p) t
WHERE rank <= 10
"""

CHART_CONFLICTS = f"""
SELECT ledger_account, list_sort(list(DISTINCT chapter) FILTER (WHERE chapter IS NOT NULL)) AS chapters,
       count(*) AS versions
FROM ({STAGED_CHART}) c
GROUP BY ledger_account
HAVING count(DISTINCT chapter) >= 2
"""

# Current state per run: per column the latest non-null value, images ordered
# by finished_at with NULL first; status upper-cased, RUNNING read as STARTED.
RUN_STATE = r"""
WITH o AS (SELECT DISTINCT run_id, dag_id, task_id, CAST(started_at AS TIMESTAMP) AS started_at,
                  CAST(finished_at AS TIMESTAMP) AS finished_at, status, rows_loaded, note,
                  coalesce(CAST(finished_at AS TIMESTAMP), TIMESTAMP '0001-01-01') AS ord,
                  CAST(coalesce(upper(status) IN ('SUCCESS', 'FAILED'), false) AS INTEGER) AS rnk
           FROM etl_runs),
s AS (SELECT run_id, arg_min(dag_id, (ord, rnk, started_at, dag_id, task_id)) AS dag_id,
             arg_min(task_id, (ord, rnk, started_at, dag_id, task_id)) AS task_id,
             arg_min(started_at, (ord, rnk, started_at, dag_id, task_id)) AS started_at,
             arg_max(finished_at, (ord, rnk, finished_at)) FILTER (WHERE finished_at IS NOT NULL) AS finished_at,
             upper(arg_max(status, (ord, rnk, status)) FILTER (WHERE status IS NOT NULL)) AS status,
             arg_max(rows_loaded, (ord, rnk, rows_loaded)) FILTER (WHERE rows_loaded IS NOT NULL) AS rows_loaded,
             arg_max(note, (ord, rnk, note)) FILTER (WHERE note IS NOT NULL) AS note
      FROM o GROUP BY run_id)
SELECT run_id, dag_id, task_id, started_at, finished_at,
       CASE WHEN status = 'RUNNING' THEN 'STARTED' ELSE status END AS status, rows_loaded, note
FROM s
"""

TASK_RUN_SUMMARY = f"""
SELECT dag_id, task_id, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
       coalesce(sum(rows_loaded) FILTER (WHERE status = 'SUCCESS'), 0) AS rows_loaded,
       CAST(sum(epoch_us(finished_at) - epoch_us(started_at)) AS DOUBLE)
         / count(finished_at) / 1e6 AS mean_seconds,
       CAST(max(epoch_us(finished_at) - epoch_us(started_at)) AS DOUBLE) / 1e6 AS max_seconds
FROM ({RUN_STATE}) s GROUP BY dag_id, task_id
"""

STUCK_RUNS = f"""
SELECT run_id, dag_id, task_id, started_at,
       (epoch_us((SELECT max(CAST(started_at AS TIMESTAMP)) FROM etl_runs)) - epoch_us(started_at)) / 3.6e9 AS age_hours
FROM ({RUN_STATE}) s
WHERE finished_at IS NULL
  AND epoch_us((SELECT max(CAST(started_at AS TIMESTAMP)) FROM etl_runs)) - epoch_us(started_at) >= 24 * 3.6e9
"""

# Days a held foreign currency converts at the default rate, and why.
RATE_COVERAGE_GAPS = f"""
WITH held AS (SELECT DISTINCT currency_rk FROM ({STAGED_ACCOUNTS}) a
              WHERE data_actual_date <= DATE '2018-06-30'
                AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-01-01')
                AND NOT coalesce(currency_code IN ('810', '643'), false)),
days AS (SELECT CAST(d AS DATE) AS on_date
         FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-06-30', INTERVAL 1 DAY) t(d))
SELECT h.currency_rk, d.on_date,
       CASE WHEN coalesce(rt.rows_valid, 0) = 0 THEN 'no_rate' ELSE 'null_rate' END AS reason
FROM held h CROSS JOIN days d
LEFT JOIN ({RATE_TABLE}) rt ON rt.currency_rk = h.currency_rk AND rt.on_date = d.on_date
WHERE coalesce(rt.is_default, true)
"""

# Pairs of versions of one account covering a common day.
ACCOUNT_VERSION_OVERLAPS = f"""
WITH v AS (SELECT account_rk, data_actual_date AS s, data_actual_end_date AS e
           FROM ({STAGED_ACCOUNTS}) a
           WHERE data_actual_end_date IS NULL OR data_actual_end_date >= data_actual_date)
SELECT a.account_rk, a.s AS first_start, b.s AS second_start,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_to
FROM v a JOIN v b ON a.account_rk = b.account_rk AND a.s < b.s AND (a.e IS NULL OR b.s <= a.e)
"""

# Balance of every active account-day: runs of consecutive active days carry
# a running sum of signed movements, seeded only on the range's first day.
RUNNING_BALANCE = f"""
WITH sp AS ({ACCOUNT_DAY_SPINE}), t AS ({DAILY_TURNOVER}), sd AS ({SEED_BALANCES}),
m AS (SELECT sp.on_date, sp.account_rk, sp.char_type,
             CASE WHEN sp.char_type = 'А' THEN coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
                  ELSE coalesce(t.credit_amount, 0) - coalesce(t.debet_amount, 0) END AS mv,
             CASE WHEN sp.char_type = 'А' THEN coalesce(t.debet_amount_rub, 0) - coalesce(t.credit_amount_rub, 0)
                  ELSE coalesce(t.credit_amount_rub, 0) - coalesce(t.debet_amount_rub, 0) END AS mv_rub,
             sp.on_date - CAST(row_number() OVER (PARTITION BY sp.account_rk ORDER BY sp.on_date) AS INTEGER) AS grp
      FROM sp LEFT JOIN t ON t.on_date = sp.on_date AND t.account_rk = sp.account_rk),
r AS (SELECT *, min(on_date) OVER (PARTITION BY account_rk, grp) AS run_start,
             sum(mv) OVER (PARTITION BY account_rk, grp ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS cum,
             sum(mv_rub) OVER (PARTITION BY account_rk, grp ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS cum_rub
      FROM m)
SELECT r.on_date, r.account_rk, r.run_start,
       CAST(r.cum + CASE WHEN r.run_start = DATE '2018-01-01' THEN coalesce(sd.balance_out, 0) ELSE 0 END
            AS DECIMAL(18,2)) AS balance_out,
       CAST(r.cum_rub + CASE WHEN r.run_start = DATE '2018-01-01' THEN coalesce(sd.balance_out_rub, 0) ELSE 0 END
            AS DECIMAL(18,2)) AS balance_out_rub
FROM r LEFT JOIN sd ON sd.account_rk = r.account_rk
"""

BACKFILL_BALANCES = f"""
SELECT on_date, account_rk, balance_out, balance_out_rub FROM ({RUNNING_BALANCE}) r
"""

ROWS_WRITTEN = f"""
WITH days AS (SELECT CAST(d AS DATE) AS on_date
              FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-06-30', INTERVAL 1 DAY) t(d))
SELECT d.on_date,
       (SELECT count(*) FROM ({DAILY_TURNOVER}) t WHERE t.on_date = d.on_date) AS turnover_rows,
       (SELECT count(*) FROM ({ACCOUNT_DAY_SPINE}) b WHERE b.on_date = d.on_date) AS balance_rows
FROM days d
"""

# Month-end balance rows with that day's account version.
_MONTH_END = f"""
SELECT b.*, a.currency_rk, a.currency_code, a.char_type, substring(a.account_number, 1, 5) AS ledger_account
FROM ({BACKFILL_BALANCES}) b
JOIN (SELECT * FROM (SELECT sp.on_date, sp.account_rk, a.*,
                            row_number() OVER (PARTITION BY sp.on_date, sp.account_rk ORDER BY a.data_actual_date DESC) AS rn2
                     FROM (SELECT DISTINCT on_date, account_rk FROM ({ACCOUNT_DAY_SPINE}) s) sp
                     JOIN ({STAGED_ACCOUNTS}) a ON a.account_rk = sp.account_rk AND a.data_actual_date <= sp.on_date
                          AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= sp.on_date)) x
      WHERE rn2 = 1) a ON a.on_date = b.on_date AND a.account_rk = b.account_rk
WHERE b.on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31', DATE '2018-04-30',
                    DATE '2018-05-31', DATE '2018-06-30')
"""

CURRENCY_EXPOSURE = f"""
SELECT on_date, currency_rk, sum(balance_out) AS balance, sum(balance_out_rub) AS balance_rub, count(*) AS accounts
FROM ({_MONTH_END}) m GROUP BY on_date, currency_rk
"""

CURRENCY_SPLIT_SUMS = f"""
SELECT on_date, ledger_account,
       coalesce(sum(balance_out_rub) FILTER (WHERE coalesce(currency_code IN ('810', '643'), false)), 0) AS balance_rub,
       coalesce(sum(balance_out_rub) FILTER (WHERE NOT coalesce(currency_code IN ('810', '643'), false)), 0) AS balance_val,
       coalesce(sum(balance_out_rub), 0) AS balance_total
FROM ({_MONTH_END}) m GROUP BY on_date, ledger_account
"""

NEGATIVE_ASSET_BALANCES = f"""
SELECT on_date, account_rk, balance_out_rub FROM ({_MONTH_END}) m WHERE char_type = 'А' AND balance_out_rub < 0
"""

BALANCE_RECONCILIATION = f"""
SELECT s.on_date, s.account_rk, s.balance_out AS snapshot_balance, b.balance_out AS computed_balance,
       s.balance_out - b.balance_out AS difference
FROM ({STAGED_BALANCES}) s
LEFT JOIN ({BACKFILL_BALANCES}) b ON b.on_date = s.on_date AND b.account_rk = s.account_rk
WHERE s.on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31', DATE '2018-04-30', DATE '2018-05-31')
"""

LEFT_JOIN_ZERO_FILL = f"""
WITH acc AS (SELECT DISTINCT account_rk FROM ({STAGED_ACCOUNTS}) a
             WHERE data_actual_date <= DATE '2018-06-30'
               AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-01-01')),
t AS (SELECT account_rk, sum(debet_amount_rub) AS d, sum(credit_amount_rub) AS c FROM ({DAILY_TURNOVER}) x
      WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30' GROUP BY account_rk),
cl AS (SELECT account_rk, balance_out_rub FROM ({BACKFILL_BALANCES}) b WHERE on_date = DATE '2018-06-30')
SELECT acc.account_rk, CAST(coalesce(sd.balance_out_rub, 0) AS DECIMAL(28,2)) AS opening_rub,
       CAST(coalesce(t.d, 0) AS DECIMAL(28,2)) AS turn_deb_rub, CAST(coalesce(t.c, 0) AS DECIMAL(28,2)) AS turn_cre_rub,
       CAST(coalesce(cl.balance_out_rub, 0) AS DECIMAL(28,2)) AS closing_rub
FROM acc LEFT JOIN ({SEED_BALANCES}) sd ON sd.account_rk = acc.account_rk
LEFT JOIN t ON t.account_rk = acc.account_rk LEFT JOIN cl ON cl.account_rk = acc.account_rk
"""

_PERIODS = r"""
SELECT CAST(m AS DATE) AS from_date, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS to_date,
       CAST(m - INTERVAL 1 DAY AS DATE) AS prev_date
FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-06-01', INTERVAL 1 MONTH) t(m)
"""

# Distinct classes per month: versions overlapping the month joined to chart
# rows by ledger prefix (chart dates ignored).
DISTINCT_ACCOUNT_CLASSES = f"""
SELECT DISTINCT p.from_date, p.to_date, p.prev_date, a.account_rk, substring(a.account_number, 1, 5) AS ledger_account,
       a.char_type AS characteristic, ch.chapter, coalesce(a.currency_code IN ('810', '643'), false) AS is_rub
FROM ({_PERIODS}) p
JOIN ({STAGED_ACCOUNTS}) a ON a.data_actual_date <= p.to_date
     AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= p.from_date)
JOIN ({STAGED_CHART}) ch ON CAST(ch.ledger_account AS VARCHAR) = substring(a.account_number, 1, 5)
"""

# Form 101 per month: opening on prev_date, turnover over the month, closing
# on to_date, summed per class into rouble, foreign and total.
TRIAL_BALANCE = f"""
WITH cl AS ({DISTINCT_ACCOUNT_CLASSES}),
bal AS (SELECT on_date, account_rk, balance_out_rub FROM ({SEED_BALANCES}) s
        UNION ALL SELECT on_date, account_rk, balance_out_rub FROM ({BACKFILL_BALANCES}) b),
turn AS (SELECT p.from_date, t.account_rk, sum(t.debet_amount_rub) AS d, sum(t.credit_amount_rub) AS c
         FROM ({_PERIODS}) p JOIN ({DAILY_TURNOVER}) t ON t.on_date BETWEEN p.from_date AND p.to_date
         GROUP BY p.from_date, t.account_rk),
f AS (SELECT cl.*, coalesce(bi.balance_out_rub, 0) AS bi, coalesce(tu.d, 0) AS td, coalesce(tu.c, 0) AS tc,
             coalesce(bo.balance_out_rub, 0) AS bo
      FROM cl LEFT JOIN bal bi ON bi.account_rk = cl.account_rk AND bi.on_date = cl.prev_date
      LEFT JOIN turn tu ON tu.account_rk = cl.account_rk AND tu.from_date = cl.from_date
      LEFT JOIN bal bo ON bo.account_rk = cl.account_rk AND bo.on_date = cl.to_date)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       CAST(coalesce(sum(bi) FILTER (WHERE is_rub), 0) AS DECIMAL(23,8)) AS balance_in_rub,
       CAST(coalesce(sum(bi) FILTER (WHERE NOT is_rub), 0) AS DECIMAL(23,8)) AS balance_in_val,
       CAST(coalesce(sum(bi), 0) AS DECIMAL(23,8)) AS balance_in_total,
       CAST(coalesce(sum(td) FILTER (WHERE is_rub), 0) AS DECIMAL(23,8)) AS turn_deb_rub,
       CAST(coalesce(sum(td) FILTER (WHERE NOT is_rub), 0) AS DECIMAL(23,8)) AS turn_deb_val,
       CAST(coalesce(sum(td), 0) AS DECIMAL(23,8)) AS turn_deb_total,
       CAST(coalesce(sum(tc) FILTER (WHERE is_rub), 0) AS DECIMAL(23,8)) AS turn_cre_rub,
       CAST(coalesce(sum(tc) FILTER (WHERE NOT is_rub), 0) AS DECIMAL(23,8)) AS turn_cre_val,
       CAST(coalesce(sum(tc), 0) AS DECIMAL(23,8)) AS turn_cre_total,
       CAST(coalesce(sum(bo) FILTER (WHERE is_rub), 0) AS DECIMAL(23,8)) AS balance_out_rub,
       CAST(coalesce(sum(bo) FILTER (WHERE NOT is_rub), 0) AS DECIMAL(23,8)) AS balance_out_val,
       CAST(coalesce(sum(bo), 0) AS DECIMAL(23,8)) AS balance_out_total
FROM f GROUP BY from_date, to_date, chapter, ledger_account, characteristic
"""

REPORT_SORTED = f"""
SELECT CAST(row_number() OVER (ORDER BY ledger_account NULLS FIRST, characteristic NULLS FIRST,
                                         chapter NULLS FIRST) AS INTEGER) AS position, *
FROM ({TRIAL_BALANCE}) t WHERE to_date = DATE '2018-01-31'
"""

REPORT_CONTROL_TOTALS = f"""
SELECT to_date, count(*) AS report_rows,
       CAST(sum(balance_in_total) AS DECIMAL(38,8)) AS balance_in_total,
       CAST(sum(turn_deb_total) AS DECIMAL(38,8)) AS turn_deb_total,
       CAST(sum(turn_cre_total) AS DECIMAL(38,8)) AS turn_cre_total,
       CAST(sum(balance_out_total) AS DECIMAL(38,8)) AS balance_out_total,
       count(*) FILTER (WHERE balance_in_total <> balance_in_rub + balance_in_val
                           OR turn_deb_total <> turn_deb_rub + turn_deb_val
                           OR turn_cre_total <> turn_cre_rub + turn_cre_val
                           OR balance_out_total <> balance_out_rub + balance_out_val) AS identity_breaks
FROM ({TRIAL_BALANCE}) t GROUP BY to_date
"""

DORMANT_ACCOUNTS = f"""
WITH full_months AS (
  SELECT CAST(date_trunc('month', on_date) AS DATE) AS from_date, account_rk
  FROM ({ACCOUNT_DAY_SPINE}) s GROUP BY 1, 2
  HAVING count(*) = day(last_day(CAST(date_trunc('month', on_date) AS DATE))))
SELECT f.from_date, f.account_rk FROM full_months f
WHERE NOT EXISTS (SELECT 1 FROM ({DAILY_TURNOVER}) t WHERE t.account_rk = f.account_rk
                  AND CAST(date_trunc('month', t.on_date) AS DATE) = f.from_date)
"""

LEDGER_DAILY_BALANCE = f"""
WITH v AS (SELECT * FROM (SELECT sp.on_date, sp.account_rk, a.account_number, a.char_type,
                                 row_number() OVER (PARTITION BY sp.on_date, sp.account_rk ORDER BY a.data_actual_date DESC) AS rn
                          FROM ({ACCOUNT_DAY_SPINE}) sp
                          JOIN ({STAGED_ACCOUNTS}) a ON a.account_rk = sp.account_rk AND a.data_actual_date <= sp.on_date
                               AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= sp.on_date)) x WHERE rn = 1)
SELECT b.on_date, substring(v.account_number, 1, 5) AS ledger_account, v.char_type AS characteristic,
       CAST(sum(b.balance_out_rub) AS DECIMAL(28,2)) AS balance_rub, count(*) AS accounts
FROM ({BACKFILL_BALANCES}) b JOIN v ON v.on_date = b.on_date AND v.account_rk = b.account_rk
GROUP BY 1, 2, 3
"""

PREVIOUS_DAY_JOIN = f"""
WITH t AS ({DAILY_TURNOVER})
SELECT t.on_date, t.account_rk, p.credit_amount AS prev_credit_amount, p.debet_amount AS prev_debet_amount
FROM t LEFT JOIN t p ON p.account_rk = t.account_rk AND p.on_date = t.on_date - 1
"""

SIGNED_MOVEMENT = f"""
WITH t AS ({DAILY_TURNOVER}), sp AS ({ACCOUNT_DAY_SPINE})
SELECT t.on_date, t.account_rk, sp.char_type,
       CAST(CASE WHEN sp.char_type = 'А' THEN t.debet_amount - t.credit_amount ELSE t.credit_amount - t.debet_amount END
            AS DECIMAL(19,2)) AS movement,
       CAST(CASE WHEN sp.char_type = 'А' THEN t.debet_amount_rub - t.credit_amount_rub
                 ELSE t.credit_amount_rub - t.debet_amount_rub END AS DECIMAL(19,2)) AS movement_rub
FROM t JOIN (SELECT * FROM (SELECT t2.on_date, t2.account_rk, a.char_type,
                                   row_number() OVER (PARTITION BY t2.on_date, t2.account_rk ORDER BY a.data_actual_date DESC) AS rn
                            FROM ({DAILY_TURNOVER}) t2 JOIN ({STAGED_ACCOUNTS}) a ON a.account_rk = t2.account_rk
                                 AND a.data_actual_date <= t2.on_date
                                 AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= t2.on_date)) x
             WHERE rn = 1) sp ON sp.on_date = t.on_date AND sp.account_rk = t.account_rk
"""

POINT_IN_TIME_JOIN = f"""
WITH legs AS ({POSTING_LEGS}),
v AS (SELECT l.extract_file, l.line_no, l.side, l.oper_date, l.account_rk, a.data_actual_date AS version_date,
             a.char_type, a.currency_rk, a.currency_code,
             CASE WHEN l.side = 'credit' THEN l.credit_amount ELSE l.debet_amount END AS amount,
             row_number() OVER (PARTITION BY l.extract_file, l.line_no, l.side ORDER BY a.data_actual_date DESC) AS rn
      FROM legs l JOIN ({STAGED_ACCOUNTS}) a ON a.account_rk = l.account_rk AND a.data_actual_date <= l.oper_date
           AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= l.oper_date))
SELECT extract_file, line_no, side, oper_date, account_rk, version_date, char_type, currency_rk, currency_code, amount
FROM v WHERE rn = 1
"""

SNAPSHOT_ACCOUNT_JOIN = f"""
SELECT b.on_date, b.account_rk, a.data_actual_date AS version_date, b.balance_out,
       b.currency_rk AS snapshot_currency_rk, a.currency_rk, a.char_type
FROM ({STAGED_BALANCES}) b JOIN ({STAGED_ACCOUNTS}) a ON a.account_rk = b.account_rk
WHERE b.on_date = DATE '2017-12-31'
"""

PARSE_DATES_DROP_INVALID = r"""
SELECT 'ft_posting_f' AS table_name, extract_file, line_no, CAST(try_strptime(oper_date, '%d-%m-%Y') AS DATE) AS business_date
FROM ft_posting_f
WHERE regexp_full_match(oper_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND try_strptime(oper_date, '%d-%m-%Y') IS NOT NULL
UNION ALL
SELECT 'ft_balance_f', extract_file, line_no, CAST(try_strptime(on_date, '%d.%m.%Y') AS DATE)
FROM ft_balance_f
WHERE regexp_full_match(on_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND try_strptime(on_date, '%d.%m.%Y') IS NOT NULL
"""

TRIM_TRUNCATE = r"""
SELECT currency_rk, data_actual_date, extract_file, line_no,
       nullif(substring(regexp_replace(currency_code, '^\s+|\s+$', '', 'g'), 1, 3), '') AS currency_code,
       nullif(substring(regexp_replace(code_iso_char, '^\s+|\s+$', '', 'g'), 1, 3), '') AS code_iso_char
FROM md_currency_d
"""

DROP_ALL_DUPLICATES = r"""
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, extract_file, line_no
FROM (SELECT *, count(*) OVER (PARTITION BY oper_date, credit_account_rk, debet_account_rk, credit_amount,
                                            debet_amount, extract_file) AS n FROM ft_posting_f) t
WHERE n = 1
"""

HEAVY_DEBIT_ACCOUNTS = f"""
WITH p AS ({STAGED_POSTINGS})
SELECT debet_account_rk, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY debet_account_rk HAVING count(*) / (SELECT count(*) FROM p) >= 0.01
"""

APPROX_DISTINCT_COUNTERPARTIES = f"""
SELECT debet_account_rk, CAST(count(DISTINCT credit_account_rk) AS DOUBLE) AS counterparties
FROM ({STAGED_POSTINGS}) p GROUP BY debet_account_rk
"""

# Balances of corrected files inserted only for keys the target lacks.
_BAL_SPLIT = r"""
SELECT on_date, account_rk, currency_rk, balance_out
FROM (SELECT CAST(try_strptime(on_date, '%d.%m.%Y') AS DATE) AS on_date, account_rk, currency_rk,
             CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(18,2)) AS balance_out,
             row_number() OVER (PARTITION BY try_strptime(on_date, '%d.%m.%Y'), account_rk
                                ORDER BY extract_file DESC, line_no DESC) AS rn
      FROM (SELECT *, count(*) OVER (PARTITION BY on_date, account_rk, currency_rk, balance_out, extract_file) AS n
            FROM ft_balance_f WHERE {cond}) t
      WHERE n = 1 AND regexp_full_match(on_date, '[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}')
        AND try_strptime(on_date, '%d.%m.%Y') IS NOT NULL) u
WHERE rn = 1
"""
_TARGET = _BAL_SPLIT.format(cond="extract_file NOT LIKE '%\\_corr\\_%' ESCAPE '\\'")
_INCOMING = _BAL_SPLIT.format(cond="extract_file LIKE '%\\_corr\\_%' ESCAPE '\\'")

INSERT_IF_ABSENT = f"""
SELECT * FROM ({_TARGET}) t
UNION ALL
SELECT * FROM ({_INCOMING}) i WHERE NOT EXISTS (SELECT 1 FROM ({_TARGET}) t
                                                WHERE t.on_date = i.on_date AND t.account_rk = i.account_rk)
"""

REPLACE_SLICE = f"""
SELECT * FROM ({_TARGET}) t WHERE t.on_date NOT IN (SELECT on_date FROM ({_INCOMING}) i)
UNION ALL
SELECT * FROM ({_INCOMING}) i
"""

# Rouble turnover per branch (account-number digits 10-13 of the day's
# version) and month, with the number of accounts that had turnover.
BRANCH_TURNOVER = f"""
WITH t AS (SELECT * FROM (SELECT t.*, a.account_number,
                                 row_number() OVER (PARTITION BY t.on_date, t.account_rk ORDER BY a.data_actual_date DESC) AS rn
                          FROM ({DAILY_TURNOVER}) t JOIN ({STAGED_ACCOUNTS}) a ON a.account_rk = t.account_rk
                               AND a.data_actual_date <= t.on_date
                               AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= t.on_date)) x
           WHERE rn = 1 AND on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30')
SELECT CAST(date_trunc('month', on_date) AS DATE) AS from_date, substring(account_number, 10, 4) AS branch,
       CAST(sum(debet_amount_rub) AS DECIMAL(28,2)) AS debet_rub, CAST(sum(credit_amount_rub) AS DECIMAL(28,2)) AS credit_rub,
       count(DISTINCT account_rk) AS accounts
FROM t GROUP BY 1, 2
"""

# Posting lines that cannot reach the turnover mart in full, with reasons.
POSTING_QUARANTINE = f"""
WITH a AS ({STAGED_ACCOUNTS}),
raw AS (SELECT *, count(*) OVER (PARTITION BY oper_date, credit_account_rk, debet_account_rk, credit_amount,
                                              debet_amount, extract_file) AS n,
               CASE WHEN regexp_full_match(oper_date, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                    THEN CAST(try_strptime(oper_date, '%d-%m-%Y') AS DATE) END AS d
        FROM ft_posting_f),
r AS (SELECT extract_file, line_no, unnest(list_filter([
        CASE WHEN n > 1 THEN 'duplicate' END,
        CASE WHEN d IS NULL THEN 'bad_date' END,
        CASE WHEN d IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM a WHERE a.account_rk = raw.credit_account_rk AND a.data_actual_date <= raw.d
                 AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= raw.d)) THEN 'credit_no_version' END,
        CASE WHEN d IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM a WHERE a.account_rk = raw.debet_account_rk AND a.data_actual_date <= raw.d
                 AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= raw.d)) THEN 'debit_no_version' END,
        CASE WHEN credit_amount IS NULL THEN 'null_credit' END,
        CASE WHEN debet_amount IS NULL THEN 'null_debit' END], lambda x: x IS NOT NULL)) AS reason
      FROM raw)
SELECT extract_file, line_no, list_sort(list(DISTINCT reason)) AS reasons FROM r GROUP BY extract_file, line_no
"""


def _constraint_sql() -> str:
    """NOT NULL, length and duplicate-key counts per table, rule and column,
    stated per table from its specification."""
    parts = []
    for table, spec in SPECS.items():
        for c in spec.not_null:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}")
        for c, n in spec.max_len.items():
            parts.append(f"SELECT '{table}', 'too_long', '{c}', "
                         f"count(*) FILTER (WHERE length({c}) > {n}) FROM {table}")
        if spec.key:
            data = ", ".join(c for c in spec.columns)
            key = ", ".join(spec.key)
            parts.append(f"SELECT '{table}', 'duplicate_key', '{','.join(spec.key)}', count(*) FROM "
                         f"(SELECT {key} FROM (SELECT DISTINCT {data} FROM {table}) d "
                         f"GROUP BY {key} HAVING count(*) > 1) k")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS = _constraint_sql()

# Files with postings dated before their delivery day (from the file name).
LATE_POSTING_RESTATEMENT = f"""
SELECT extract_file, delivered_on, count(*) FILTER (WHERE oper_date < delivered_on) AS late_postings,
       min(oper_date) AS restated_from, count(DISTINCT oper_date) AS turnover_dates
FROM (SELECT *, CAST(strptime(regexp_extract(extract_file, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS delivered_on
      FROM ({STAGED_POSTINGS}) s) p
GROUP BY extract_file, delivered_on
HAVING count(*) FILTER (WHERE oper_date < delivered_on) > 0
"""

# One successful turnover run per day of the range with the rows written.
RUN_AUDIT = f"""
SELECT 'on_date=' || strftime(d.on_date, '%Y-%m-%d') AS note, 'fill_dm' AS dag_id, 'dm_account_turnover' AS task_id,
       'SUCCESS' AS status, (SELECT count(*) FROM ({DAILY_TURNOVER}) t WHERE t.on_date = d.on_date) AS rows_loaded
FROM (SELECT CAST(x AS DATE) AS on_date
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-06-30', INTERVAL 1 DAY) g(x)) d
"""

# Rows of each month's marts, report and export file (header included).
MONTH_END_CLOSE = f"""
SELECT p.to_date,
       (SELECT count(*) FROM ({DAILY_TURNOVER}) t WHERE t.on_date BETWEEN p.from_date AND p.to_date) AS turnover_rows,
       (SELECT count(*) FROM ({ACCOUNT_DAY_SPINE}) b WHERE b.on_date BETWEEN p.from_date AND p.to_date) AS balance_rows,
       (SELECT count(*) FROM ({TRIAL_BALANCE}) r WHERE r.to_date = p.to_date) AS report_rows,
       (SELECT count(*) + 1 FROM ({TRIAL_BALANCE}) r WHERE r.to_date = p.to_date) AS export_lines
FROM ({_PERIODS}) p
"""

SQL: dict[str, str] = {
    "full_reload": STAGED_POSTINGS,
    "upsert_accounts": STAGED_ACCOUNTS,
    "upsert_balances": STAGED_BALANCES,
    "sum_legs": SUM_LEGS,
    "upsert_rates": STAGED_RATES,
    "upsert_currencies": STAGED_CURRENCIES,
    "upsert_ledger_accounts": STAGED_CHART,
    "asof_rate_join": f"SELECT currency_rk, on_date, rate, is_default FROM ({RATE_TABLE}) r",
    "account_day_spine": ACCOUNT_DAY_SPINE,
    "daily_turnover": DAILY_TURNOVER,
    "seed_balances": SEED_BALANCES,
    "convert_currency": CONVERT_CURRENCY,
    "valid_at": VALID_AT,
    "valid_during": VALID_DURING,
    "latest_version": f"""SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type,
                                 currency_rk, currency_code FROM ({LATEST_VERSION}) v""",
    "classify_account": CLASSIFY_ACCOUNT,
    "ledger_prefix_join": LEDGER_PREFIX_JOIN,
    "date_slice": DATE_SLICE,
    "report_period": REPORT_PERIOD,
    "posting_legs": POSTING_LEGS,
    "period_turnover": PERIOD_TURNOVER,
    "top_accounts_by_turnover": TOP_ACCOUNTS_BY_TURNOVER,
    "run_state": RUN_STATE,
    "task_run_summary": TASK_RUN_SUMMARY,
    "stuck_runs": STUCK_RUNS,
    "backfill_balances": BACKFILL_BALANCES,
    "rows_written": ROWS_WRITTEN,
    "currency_exposure": CURRENCY_EXPOSURE,
    "currency_split_sums": CURRENCY_SPLIT_SUMS,
    "negative_asset_balances": NEGATIVE_ASSET_BALANCES,
    "balance_reconciliation": BALANCE_RECONCILIATION,
    "left_join_zero_fill": LEFT_JOIN_ZERO_FILL,
    "distinct_account_classes": f"""SELECT from_date, account_rk, ledger_account, characteristic, chapter, is_rub
                                    FROM ({DISTINCT_ACCOUNT_CLASSES}) c""",
    "trial_balance": TRIAL_BALANCE,
    "report_sorted": REPORT_SORTED,
    "report_control_totals": REPORT_CONTROL_TOTALS,
    "dormant_accounts": DORMANT_ACCOUNTS,
    "ledger_daily_balance": LEDGER_DAILY_BALANCE,
    "previous_day_join": PREVIOUS_DAY_JOIN,
    "signed_movement": SIGNED_MOVEMENT,
    "point_in_time_join": POINT_IN_TIME_JOIN,
    "snapshot_account_join": SNAPSHOT_ACCOUNT_JOIN,
    "parse_dates_drop_invalid": PARSE_DATES_DROP_INVALID,
    "trim_truncate": TRIM_TRUNCATE,
    "drop_all_duplicates": DROP_ALL_DUPLICATES,
    "insert_if_absent": INSERT_IF_ABSENT,
    "replace_slice": REPLACE_SLICE,
    "branch_turnover": BRANCH_TURNOVER,
    "table_create_clone": TRIAL_BALANCE,
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "running_balance": f"SELECT on_date, account_rk, run_start, balance_out FROM ({RUNNING_BALANCE}) r",
    "daily_balance": BACKFILL_BALANCES,
    "backfill_resume": BACKFILL_BALANCES,
    "posting_stream_turnover": DAILY_TURNOVER,
    "run_log_stream_state": RUN_STATE,
    "run_audit": RUN_AUDIT,
    "month_end_close": MONTH_END_CLOSE,
}


def all_sql() -> dict[str, str]:
    return dict(SQL)
