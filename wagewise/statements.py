"""What the jobs compute, stated as DuckDB SQL over the same tables; the tests compare the two."""

from __future__ import annotations

# Loan limit of a score in DuckDB SQL: average salary capped at 100000.
_LIMIT_SQL = "CASE WHEN average_salary > 100000 THEN 100000.00 ELSE average_salary END"

DISBURSEMENT_BY_THRESHOLD_SQL = f"""
WITH s AS (SELECT run_seq, confidence_percentage AS cp, {_LIMIT_SQL} AS lim FROM credit_score)
SELECT run_seq,
       count(*)::BIGINT AS scored,
       count(*) FILTER (WHERE cp > 20)::BIGINT AS cp_gt_20,
       count(*) FILTER (WHERE cp > 30)::BIGINT AS cp_gt_30,
       count(*) FILTER (WHERE cp > 40)::BIGINT AS cp_gt_40,
       count(*) FILTER (WHERE cp > 50)::BIGINT AS cp_gt_50,
       sum(lim)::DECIMAL(28,2) AS disbursement,
       sum(lim) FILTER (WHERE cp > 20)::DECIMAL(28,2) AS disbursement_gt_20,
       sum(lim) FILTER (WHERE cp > 30)::DECIMAL(28,2) AS disbursement_gt_30,
       sum(lim) FILTER (WHERE cp > 40)::DECIMAL(28,2) AS disbursement_gt_40,
       sum(lim) FILTER (WHERE cp > 50)::DECIMAL(28,2) AS disbursement_gt_50
FROM s GROUP BY run_seq
"""

ELIGIBLE_BY_PRODUCT_SQL = """
SELECT run_seq, product, count(*)::BIGINT AS eligible FROM score_fact GROUP BY run_seq, product
"""

LATEST_KPI_REPORT_SQL = f"""
WITH cs AS (SELECT confidence_percentage AS cp, {_LIMIT_SQL} AS lim
            FROM credit_score WHERE run_seq = 12),
     lc AS (SELECT DISTINCT customer_code FROM loan_facts WHERE customer_code IS NOT NULL),
     m AS (
  SELECT 'run_date' AS description, NULL::VARCHAR AS label, '2025-01-01 08:00:00' AS value
  UNION ALL SELECT 'accounts_in_master', NULL, count(DISTINCT account_number)::VARCHAR FROM account_master
  UNION ALL SELECT 'accounts_in_transactions', NULL, count(DISTINCT account_number)::VARCHAR FROM txn_base
  UNION ALL SELECT 'accounts_in_balances', NULL, count(DISTINCT account_number)::VARCHAR FROM balance_summary
  UNION ALL SELECT 'customers_with_loan', NULL, count(*)::VARCHAR FROM lc
  UNION ALL SELECT 'active_accounts', NULL,
         count(DISTINCT account_number) FILTER (WHERE active_flag = 1)::VARCHAR FROM account_master
  UNION ALL SELECT 'salary_accounts', NULL, count(*)::VARCHAR FROM salary_metrics WHERE run_seq = 12
  UNION ALL SELECT 'salary_accounts_with_loan', NULL, count(DISTINCT t.account_number)::VARCHAR
         FROM txn_base t JOIN account_master a ON t.account_number = a.account_number
         JOIN lc ON a.customer_code = lc.customer_code WHERE t.is_salary = 1
  UNION ALL SELECT 'analysis_date_range', NULL, '2024-01-01-to-2024-12-31'
  UNION ALL SELECT 'transactions_in_window', NULL, count(*)::VARCHAR FROM txn_base
         WHERE tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  UNION ALL SELECT 'balances_in_window', NULL, count(*)::VARCHAR FROM balance_summary
         WHERE tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  UNION ALL SELECT 'eligible_for_analysis', NULL, count(*)::VARCHAR FROM score_fact WHERE run_seq = 12
  UNION ALL SELECT 'eligible_by_product', product, count(*)::VARCHAR FROM score_fact
         WHERE run_seq = 12 GROUP BY product
  UNION ALL SELECT 'eligible_for_loan', NULL, count(*)::VARCHAR FROM cs
  UNION ALL SELECT 'eligible_for_loan_cp_gt_20', NULL, count(*) FILTER (WHERE cp > 20)::VARCHAR FROM cs
  UNION ALL SELECT 'eligible_for_loan_cp_gt_30', NULL, count(*) FILTER (WHERE cp > 30)::VARCHAR FROM cs
  UNION ALL SELECT 'eligible_for_loan_cp_gt_40', NULL, count(*) FILTER (WHERE cp > 40)::VARCHAR FROM cs
  UNION ALL SELECT 'eligible_for_loan_cp_gt_50', NULL, count(*) FILTER (WHERE cp > 50)::VARCHAR FROM cs
  UNION ALL SELECT 'max_disbursement', NULL, sum(lim)::DECIMAL(28,2)::VARCHAR FROM cs
  UNION ALL SELECT 'max_disbursement_cp_gt_20', NULL,
         (sum(lim) FILTER (WHERE cp > 20))::DECIMAL(28,2)::VARCHAR FROM cs
  UNION ALL SELECT 'max_disbursement_cp_gt_30', NULL,
         (sum(lim) FILTER (WHERE cp > 30))::DECIMAL(28,2)::VARCHAR FROM cs
  UNION ALL SELECT 'max_disbursement_cp_gt_40', NULL,
         (sum(lim) FILTER (WHERE cp > 40))::DECIMAL(28,2)::VARCHAR FROM cs
  UNION ALL SELECT 'max_disbursement_cp_gt_50', NULL,
         (sum(lim) FILTER (WHERE cp > 50))::DECIMAL(28,2)::VARCHAR FROM cs)
SELECT description, label, value FROM m
"""

# Loaded transactions: latest row per txn_id, valid rows only, dr_cr as C/D.
_TXN_ORDER_SQL = ("posted_at DESC NULLS LAST, amount DESC NULLS LAST, account_number DESC NULLS LAST, "
                  "tran_date DESC NULLS LAST, dr_cr DESC NULLS LAST, tran_code DESC NULLS LAST, "
                  "narration DESC NULLS LAST, channel DESC NULLS LAST, is_salary DESC NULLS LAST")

_KEPT_TXN_CTE = f"""kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {_TXN_ORDER_SQL}) AS rn FROM txn_base)
  WHERE rn = 1)"""

_LOADED_TXN_CTE = f"""{_KEPT_TXN_CTE},
loaded AS (
  SELECT txn_id, account_number, tran_date, posted_at, amount,
         CASE WHEN upper(trim(dr_cr)) IN ('C', 'CR') THEN 'C' ELSE 'D' END AS dr_cr,
         tran_code, narration, channel, is_salary
  FROM kept
  WHERE account_number IS NOT NULL AND tran_date IS NOT NULL AND amount IS NOT NULL
    AND tran_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
    AND upper(trim(dr_cr)) IN ('C', 'CR', 'D', 'DR'))"""

# Current accounts: latest version per account with the tie-break order.
_ACCOUNTS_CTE = """acc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY updated_at DESC NULLS LAST,
           active_flag DESC NULLS LAST, customer_code DESC NULLS LAST, product DESC NULLS LAST,
           holder_name DESC NULLS LAST, branch_code DESC NULLS LAST, open_date DESC NULLS LAST) AS rn
    FROM account_master)
  WHERE rn = 1)"""

# Loaded balances: one non-NULL, non-conflicting balance per account and date.
_BALANCES_CTE = """lb AS (
  SELECT account_number, tran_date, min(balance) AS balance FROM balance_summary
  WHERE balance IS NOT NULL GROUP BY account_number, tran_date HAVING min(balance) = max(balance))"""

_DETECTED_CTE = f"""{_LOADED_TXN_CTE},
credits AS (SELECT * FROM loaded WHERE dr_cr = 'C' AND amount > 0),
top AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT account_number, date_trunc('month', tran_date)::DATE AS salary_month, txn_id, tran_date, amount,
           row_number() OVER (PARTITION BY account_number, date_trunc('month', tran_date)
                              ORDER BY amount DESC, txn_id) AS rn
    FROM credits)
  WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY amount, txn_id) AS pos,
                  count(*) OVER (PARTITION BY account_number) AS n FROM top),
med AS (SELECT account_number, amount AS m FROM ranked WHERE pos = (n + 1) // 2),
q AS (SELECT r.*, abs(r.amount - med.m) <= 0.25 * med.m AS ok FROM ranked r JOIN med USING (account_number)),
good AS (SELECT account_number FROM q GROUP BY account_number HAVING count(*) FILTER (WHERE ok) >= 3),
detected AS (SELECT txn_id, account_number, salary_month, tran_date, amount FROM q
             WHERE ok AND account_number IN (SELECT account_number FROM good))"""

_WINDOW_SQL = "BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"

_FACT_CTE = f"""{_DETECTED_CTE},
{_ACCOUNTS_CTE},
{_BALANCES_CTE},
dw AS (SELECT * FROM detected WHERE tran_date {_WINDOW_SQL}),
eligible AS (SELECT a.account_number, a.customer_code, a.product, count(*) AS salary_credits
             FROM acc a JOIN dw ON a.account_number = dw.account_number
             WHERE a.active_flag = 1 GROUP BY ALL),
metrics AS (SELECT account_number, count(DISTINCT salary_month)::INT AS salary_months,
                   avg(amount::DOUBLE) AS avg_salary, min(amount) AS min_salary, max(amount) AS max_salary
            FROM dw GROUP BY account_number),
fact AS (
  SELECT e.account_number, e.product, m.salary_months, m.avg_salary, m.min_salary, m.max_salary,
         (SELECT avg(balance::DOUBLE) FROM lb WHERE lb.account_number = e.account_number
            AND lb.tran_date {_WINDOW_SQL}) AS avg_balance,
         CASE WHEN e.customer_code IS NOT NULL AND e.customer_code IN
              (SELECT customer_code FROM loan_facts WHERE customer_code IS NOT NULL) THEN 1 ELSE 0 END AS has_loan
  FROM eligible e LEFT JOIN metrics m USING (account_number))"""

LOAD_TRANSACTIONS_SQL = f"WITH {_LOADED_TXN_CTE} SELECT * FROM loaded"

LOAD_ACCOUNTS_SQL = f"WITH {_ACCOUNTS_CTE} SELECT * FROM acc"

LOAD_BALANCES_SQL = f"WITH {_BALANCES_CTE} SELECT * FROM lb"

LOAD_LOANS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_facts),
     owners AS (SELECT DISTINCT customer_code FROM account_master WHERE customer_code IS NOT NULL)
SELECT loan_id, l.customer_code, upper(trim(product)) AS product, sanction_date, sanctioned_amount,
       outstanding_amount, upper(trim(status)) AS status, o.customer_code IS NOT NULL AS known_customer
FROM l LEFT JOIN owners o ON l.customer_code = o.customer_code
"""


def _profile_sql(col: str, render: str) -> str:
    return (f"SELECT '{col}' AS column_name, count(*) AS rows, count(*) - count({col}) AS nulls, "
            f"count(DISTINCT {col}) AS distinct_values, {render.format(f'min({col})')} AS min_value, "
            f"{render.format(f'max({col})')} AS max_value FROM txn_base")


PROFILE_TRANSACTIONS_SQL = "\nUNION ALL ".join(
    _profile_sql(c, r) for c, r in [
        ("txn_id", "{}::VARCHAR"), ("account_number", "{}::VARCHAR"), ("tran_date", "strftime({}, '%Y-%m-%d')"),
        ("posted_at", "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"), ("amount", "{}::VARCHAR"),
        ("dr_cr", "{}"), ("tran_code", "{}"), ("narration", "{}"), ("channel", "{}"), ("is_salary", "{}::VARCHAR")])

VALIDATE_TRANSACTIONS_SQL = """
SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed FROM (
  SELECT 'account_not_null' AS rule, count(*) FILTER (WHERE account_number IS NULL) AS violations FROM txn_base
  UNION ALL SELECT 'tran_date_not_null', count(*) FILTER (WHERE tran_date IS NULL) FROM txn_base
  UNION ALL SELECT 'amount_not_null', count(*) FILTER (WHERE amount IS NULL) FROM txn_base
  UNION ALL SELECT 'tran_date_in_span', count(*) FILTER (WHERE tran_date IS NOT NULL
         AND tran_date NOT BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') FROM txn_base
  UNION ALL SELECT 'dr_cr_valid', count(*) FILTER (WHERE upper(trim(dr_cr)) NOT IN ('C', 'CR', 'D', 'DR')
         OR dr_cr IS NULL) FROM txn_base
  UNION ALL SELECT 'amount_positive', count(*) FILTER (WHERE amount <= 0) FROM txn_base
  UNION ALL SELECT 'txn_id_unique', coalesce(sum(n), 0) FROM
         (SELECT count(*) AS n FROM txn_base GROUP BY txn_id HAVING count(*) > 1)
  UNION ALL SELECT 'account_known', count(*) FROM txn_base WHERE account_number IS NOT NULL
         AND account_number NOT IN (SELECT account_number FROM account_master WHERE account_number IS NOT NULL))
"""

VALIDATE_ACCOUNTS_SQL = """
SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed FROM (
  SELECT 'customer_not_null' AS rule, count(*) FILTER (WHERE customer_code IS NULL) AS violations FROM account_master
  UNION ALL SELECT 'active_flag_valid', count(*) FILTER (WHERE active_flag IS NULL OR active_flag NOT IN (0, 1))
         FROM account_master
  UNION ALL SELECT 'product_present', count(*) FILTER (WHERE product IS NULL OR regexp_matches(product, '^\\s*$'))
         FROM account_master
  UNION ALL SELECT 'product_canonical', count(*) FILTER (WHERE product <> upper(trim(product))) FROM account_master
  UNION ALL SELECT 'account_unique', coalesce(sum(n), 0) FROM
         (SELECT count(*) AS n FROM account_master GROUP BY account_number HAVING count(*) > 1)
  UNION ALL SELECT 'account_conflict', count(*) FROM
         (SELECT account_number FROM (SELECT DISTINCT * FROM account_master) GROUP BY account_number
          HAVING count(*) > 1)
  UNION ALL SELECT 'opened_before_update', count(*) FILTER (WHERE open_date > updated_at::DATE) FROM account_master)
"""

VALIDATE_SCORING_OUTPUTS_SQL = """
WITH runs AS (SELECT run_seq FROM salary_metrics UNION SELECT run_seq FROM score_fact
              UNION SELECT run_seq FROM credit_score),
v AS (
  SELECT f.run_seq, 'fact_without_metrics' AS rule, count(*) AS n FROM score_fact f
  WHERE NOT EXISTS (SELECT 1 FROM salary_metrics m WHERE m.run_seq = f.run_seq
                    AND m.account_number = f.account_number) GROUP BY 1
  UNION ALL SELECT c.run_seq, 'score_without_fact', count(*) FROM credit_score c
  WHERE NOT EXISTS (SELECT 1 FROM score_fact f WHERE f.run_seq = c.run_seq
                    AND f.account_number = c.account_number) GROUP BY 1
  UNION ALL SELECT run_seq, 'cp_out_of_range', count(*) FILTER (WHERE confidence_percentage < 0
         OR confidence_percentage > 100) FROM credit_score GROUP BY 1
  UNION ALL SELECT run_seq, 'salary_order', count(*) FILTER (WHERE NOT (min_salary <= avg_salary
         AND avg_salary <= max_salary)) FROM salary_metrics GROUP BY 1
  UNION ALL SELECT run_seq, 'salary_months_range', count(*) FILTER (WHERE salary_months < 0
         OR salary_months > 12) FROM salary_metrics GROUP BY 1
  UNION ALL SELECT c.run_seq, 'salary_mismatch', count(*) FROM credit_score c JOIN score_fact f
         ON c.run_seq = f.run_seq AND c.account_number = f.account_number
  WHERE c.average_salary IS NOT NULL AND c.average_salary <> f.avg_salary GROUP BY 1),
rules AS (SELECT * FROM (VALUES ('fact_without_metrics'), ('score_without_fact'), ('cp_out_of_range'),
          ('salary_order'), ('salary_months_range'), ('salary_mismatch')) t(rule))
SELECT r.run_seq, rules.rule, coalesce(sum(v.n), 0)::BIGINT AS violations, coalesce(sum(v.n), 0) = 0 AS passed
FROM runs r CROSS JOIN rules LEFT JOIN v ON v.run_seq = r.run_seq AND v.rule = rules.rule
GROUP BY ALL
"""

CONTROL_TOTALS_SQL = f"""
WITH {_LOADED_TXN_CTE},
s AS (SELECT date_trunc('month', tran_date)::DATE AS month, count(*) AS r, sum(amount) AS a FROM txn_base GROUP BY 1),
t AS (SELECT date_trunc('month', tran_date)::DATE AS month, count(*) AS r, sum(amount) AS a FROM loaded GROUP BY 1)
SELECT coalesce(s.month, t.month) AS month, coalesce(s.r, 0)::BIGINT AS source_rows,
       s.a::DECIMAL(28,2) AS source_amount, coalesce(t.r, 0)::BIGINT AS target_rows,
       t.a::DECIMAL(28,2) AS target_amount, (coalesce(s.r, 0) - coalesce(t.r, 0))::BIGINT AS row_diff,
       (s.a - t.a)::DECIMAL(28,2) AS amount_diff
FROM s FULL JOIN t ON s.month IS NOT DISTINCT FROM t.month
"""


def _orphan_sql(name: str, table: str, col: str, parent: str) -> str:
    return (f"SELECT '{name}' AS check_name, count({col}) AS child_rows, "
            f"count(*) FILTER (WHERE {col} NOT IN (SELECT k FROM {parent})) AS orphan_rows, "
            f"count(DISTINCT {col}) FILTER (WHERE {col} NOT IN (SELECT k FROM {parent})) AS orphan_keys, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_refs FROM {table}")


ORPHAN_REFERENCES_SQL = (
    "WITH pa AS (SELECT DISTINCT account_number AS k FROM account_master WHERE account_number IS NOT NULL),\n"
    "pc AS (SELECT DISTINCT customer_code AS k FROM account_master WHERE customer_code IS NOT NULL)\n"
    + "\nUNION ALL ".join(_orphan_sql(*a) for a in [
        ("txn_base.account_number", "txn_base", "account_number", "pa"),
        ("balance_summary.account_number", "balance_summary", "account_number", "pa"),
        ("salary_metrics.account_number", "salary_metrics", "account_number", "pa"),
        ("score_fact.account_number", "score_fact", "account_number", "pa"),
        ("credit_score.account_number", "credit_score", "account_number", "pa"),
        ("loan_facts.customer_code", "loan_facts", "customer_code", "pc")]))

DUPLICATE_KEY_REPORT_SQL = """
SELECT table_name, key_value, sum(n)::BIGINT AS rows, count(*) AS versions, count(*) > 1 AS conflicting FROM (
  SELECT 'account_master' AS table_name, account_number::VARCHAR AS key_value, count(*) AS n
  FROM account_master WHERE account_number IS NOT NULL
  GROUP BY account_number, customer_code, active_flag, product, branch_code, holder_name, open_date, updated_at
  UNION ALL SELECT 'txn_base', txn_id::VARCHAR, count(*) FROM txn_base WHERE txn_id IS NOT NULL
  GROUP BY txn_id, account_number, tran_date, posted_at, amount, dr_cr, tran_code, narration, channel, is_salary
  UNION ALL SELECT 'loan_facts', loan_id::VARCHAR, count(*) FROM loan_facts WHERE loan_id IS NOT NULL
  GROUP BY loan_id, customer_code, product, sanction_date, sanctioned_amount, outstanding_amount, status
  UNION ALL SELECT 'balance_summary', account_number::VARCHAR || '|' || strftime(tran_date, '%Y-%m-%d'), count(*)
  FROM balance_summary WHERE account_number IS NOT NULL AND tran_date IS NOT NULL
  GROUP BY account_number, tran_date, balance)
GROUP BY table_name, key_value HAVING sum(n) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT date_trunc('month', tran_date)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE posted_at::DATE - tran_date > 1) AS late_rows,
       count(*) FILTER (WHERE posted_at::DATE - tran_date > 30) AS very_late_rows,
       max(posted_at::DATE - tran_date)::INT AS max_lag_days,
       (count(*) FILTER (WHERE posted_at::DATE - tran_date > 1))::DOUBLE / count(*) AS late_share
FROM txn_base WHERE tran_date IS NOT NULL GROUP BY 1
"""

PRODUCT_CODE_VARIANTS_SQL = """
SELECT product AS raw_product, upper(trim(product)) AS canonical, count(*) AS rows,
       count(DISTINCT account_number) AS accounts, product = upper(trim(product)) AS is_canonical
FROM account_master WHERE product IS NOT NULL GROUP BY product
"""

MONTHLY_ACTIVITY_COUNTS_SQL = """
WITH t AS (SELECT date_trunc('month', tran_date)::DATE AS month, count(*) AS txn_rows,
                  count(DISTINCT account_number) AS accounts,
                  sum(amount) FILTER (WHERE upper(trim(dr_cr)) IN ('C', 'CR')) AS credit_amount,
                  sum(amount) FILTER (WHERE upper(trim(dr_cr)) IN ('D', 'DR')) AS debit_amount
           FROM txn_base WHERE tran_date IS NOT NULL GROUP BY 1),
     b AS (SELECT date_trunc('month', tran_date)::DATE AS month, count(*) AS balance_rows
           FROM balance_summary WHERE tran_date IS NOT NULL GROUP BY 1)
SELECT coalesce(t.month, b.month) AS month, coalesce(txn_rows, 0)::BIGINT AS txn_rows,
       coalesce(accounts, 0)::BIGINT AS accounts, credit_amount::DECIMAL(28,2) AS credit_amount,
       debit_amount::DECIMAL(28,2) AS debit_amount, coalesce(balance_rows, 0)::BIGINT AS balance_rows
FROM t FULL JOIN b ON t.month = b.month
"""

CUSTOMER_EXPOSURE_SQL = """
WITH a AS (SELECT customer_code, count(DISTINCT account_number) AS accounts,
                  count(DISTINCT account_number) FILTER (WHERE active_flag = 1) AS active_accounts
           FROM account_master WHERE customer_code IS NOT NULL GROUP BY 1),
     l AS (SELECT customer_code, count(DISTINCT loan_id) AS loans, sum(sanctioned_amount) AS sanctioned,
                  sum(outstanding_amount) AS outstanding
           FROM (SELECT DISTINCT * FROM loan_facts) WHERE customer_code IS NOT NULL GROUP BY 1)
SELECT coalesce(a.customer_code, l.customer_code) AS customer_code, coalesce(accounts, 0)::BIGINT AS accounts,
       coalesce(active_accounts, 0)::BIGINT AS active_accounts, coalesce(loans, 0)::BIGINT AS loans,
       sanctioned::DECIMAL(28,2) AS sanctioned, outstanding::DECIMAL(28,2) AS outstanding
FROM a FULL JOIN l ON a.customer_code = l.customer_code
"""

ACCOUNT_SCORE_TREND_SQL = """
WITH last AS (SELECT account_number, confidence_percentage AS latest_cp FROM (
                SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY run_seq DESC) AS rn
                FROM credit_score) WHERE rn = 1)
SELECT c.account_number, count(*) AS runs_scored, min(run_seq) AS first_run, max(run_seq) AS last_run,
       count(confidence_percentage) AS cp_runs, min(confidence_percentage) AS min_cp,
       max(confidence_percentage) AS max_cp, avg(confidence_percentage::DOUBLE) AS mean_cp,
       any_value(last.latest_cp) AS latest_cp
FROM credit_score c JOIN last USING (account_number) GROUP BY c.account_number
"""

SCORE_BAND_MIGRATION_SQL = """
WITH b AS (SELECT account_number, run_seq,
                  CASE WHEN confidence_percentage IS NULL THEN 'null' WHEN confidence_percentage <= 20 THEN 'le20'
                       WHEN confidence_percentage <= 30 THEN '20_30' WHEN confidence_percentage <= 40 THEN '30_40'
                       WHEN confidence_percentage <= 50 THEN '40_50' ELSE 'gt50' END AS band
           FROM credit_score),
     ks AS (SELECT range::INT AS k FROM range(2, 13)),
     pairs AS (SELECT DISTINCT k, account_number FROM ks JOIN b ON b.run_seq IN (k - 1, k))
SELECT p.k AS run_seq, coalesce(f.band, 'absent') AS from_band, coalesce(t.band, 'absent') AS to_band,
       count(*) AS accounts
FROM pairs p
LEFT JOIN b f ON f.account_number = p.account_number AND f.run_seq = p.k - 1
LEFT JOIN b t ON t.account_number = p.account_number AND t.run_seq = p.k
GROUP BY ALL
"""

SEGMENT_MIGRATION_PER_RUN_SQL = """
WITH b AS (SELECT account_number, run_seq,
                  CASE WHEN avg_salary < 25000 THEN 'A' WHEN avg_salary < 50000 THEN 'B'
                       WHEN avg_salary < 100000 THEN 'C' WHEN avg_salary IS NOT NULL THEN 'D' ELSE 'null' END AS band
           FROM score_fact),
     ks AS (SELECT range::INT AS k FROM range(2, 13)),
     pairs AS (SELECT DISTINCT k, account_number FROM ks JOIN b ON b.run_seq IN (k - 1, k))
SELECT p.k AS run_seq, coalesce(f.band, 'absent') AS from_band, coalesce(t.band, 'absent') AS to_band,
       count(*) AS accounts
FROM pairs p
LEFT JOIN b f ON f.account_number = p.account_number AND f.run_seq = p.k - 1
LEFT JOIN b t ON t.account_number = p.account_number AND t.run_seq = p.k
GROUP BY ALL
"""

BALANCE_WINDOW_STATS_SQL = f"""
WITH {_BALANCES_CTE}
SELECT account_number, count(*) AS readings, avg(balance::DOUBLE) AS avg_balance, min(balance) AS min_balance,
       max(balance) AS max_balance, max(tran_date) AS last_date, arg_max(balance, tran_date) AS last_balance
FROM lb WHERE tran_date {_WINDOW_SQL} GROUP BY account_number
"""

SALARY_INCOME_MONTHLY_SQL = f"""
WITH {_LOADED_TXN_CTE}
SELECT account_number, date_trunc('month', tran_date)::DATE AS month, count(*) AS salary_credits,
       sum(amount)::DECIMAL(28,2) AS salary_amount, max(tran_date) AS last_salary_date
FROM loaded WHERE dr_cr = 'C' AND is_salary = 1 GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_VOLUME_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY txn_rows DESC, account_number)::INT AS rank, account_number, txn_rows,
         total_amount::DECIMAL(28,2) AS total_amount
  FROM (SELECT account_number, count(*) AS txn_rows, sum(amount) AS total_amount FROM txn_base
        WHERE account_number IS NOT NULL GROUP BY 1))
WHERE rank <= 100
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH {_ACCOUNTS_CTE},
t AS (SELECT account_number, count(*) AS txn_rows,
             max(tran_date) FILTER (WHERE tran_date <= DATE '2024-12-31') AS last_tran_date,
             count(*) FILTER (WHERE tran_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31') AS recent
      FROM txn_base WHERE account_number IS NOT NULL GROUP BY 1)
SELECT a.account_number, a.product, t.last_tran_date, coalesce(t.txn_rows, 0)::BIGINT AS txn_rows
FROM acc a LEFT JOIN t USING (account_number)
WHERE a.active_flag = 1 AND coalesce(t.recent, 0) = 0
"""

LOAN_PORTFOLIO_BY_STATUS_SQL = """
SELECT upper(trim(product)) AS product, upper(trim(status)) AS status, count(DISTINCT loan_id) AS loans,
       count(DISTINCT customer_code) AS borrowers, sum(sanctioned_amount)::DECIMAL(28,2) AS sanctioned,
       sum(outstanding_amount)::DECIMAL(28,2) AS outstanding
FROM (SELECT DISTINCT * FROM loan_facts) GROUP BY 1, 2
"""

ACCOUNT_PROFILE_LATEST_SQL = f"""
WITH {_ACCOUNTS_CTE}, {_BALANCES_CTE},
bl AS (SELECT account_number, max(tran_date) AS d, arg_max(balance, tran_date) AS b FROM lb GROUP BY 1),
lo AS (SELECT customer_code, count(DISTINCT loan_id) AS loans FROM loan_facts
       WHERE customer_code IS NOT NULL GROUP BY 1),
sc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY run_seq DESC) AS rn
                      FROM credit_score) WHERE rn = 1)
SELECT a.account_number, a.customer_code, a.active_flag, a.product, bl.d AS last_balance_date,
       bl.b AS last_balance, coalesce(lo.loans, 0)::BIGINT AS loans, sc.run_seq AS latest_run,
       sc.confidence_percentage AS latest_cp,
       CASE WHEN sc.average_salary > 100000 THEN 100000.00 ELSE sc.average_salary END AS latest_limit
FROM acc a LEFT JOIN bl USING (account_number) LEFT JOIN lo ON a.customer_code = lo.customer_code
LEFT JOIN sc ON sc.account_number = a.account_number
"""

BRANCH_PORTFOLIO_SQL = f"""
WITH {_ACCOUNTS_CTE},
s AS (SELECT account_number, confidence_percentage AS cp, {_LIMIT_SQL} AS lim FROM credit_score WHERE run_seq = 12)
SELECT a.branch_code, count(*) AS accounts, count(*) FILTER (WHERE a.active_flag = 1) AS active_accounts,
       count(s.account_number) AS scored, avg(s.cp::DOUBLE) AS avg_cp, sum(s.lim)::DECIMAL(28,2) AS disbursement
FROM acc a LEFT JOIN s USING (account_number) GROUP BY a.branch_code
"""

SCORING_FUNNEL_PER_RUN_SQL = """
WITH runs AS (SELECT run_seq FROM salary_metrics UNION SELECT run_seq FROM score_fact
              UNION SELECT run_seq FROM credit_score),
sm AS (SELECT run_seq, count(*) AS n FROM salary_metrics GROUP BY 1),
sf AS (SELECT run_seq, count(*) AS n FROM score_fact GROUP BY 1),
cs AS (SELECT run_seq, count(*) AS n, count(*) FILTER (WHERE confidence_percentage > 50) AS hi
       FROM credit_score GROUP BY 1),
ens AS (SELECT run_seq, count(DISTINCT account_number) AS n FROM score_fact f WHERE NOT EXISTS
        (SELECT 1 FROM salary_metrics m WHERE m.run_seq = f.run_seq AND m.account_number = f.account_number)
        GROUP BY 1),
sne AS (SELECT run_seq, count(DISTINCT account_number) AS n FROM credit_score c WHERE NOT EXISTS
        (SELECT 1 FROM score_fact f WHERE f.run_seq = c.run_seq AND f.account_number = c.account_number)
        GROUP BY 1),
ens2 AS (SELECT run_seq, count(DISTINCT account_number) AS n FROM score_fact f WHERE NOT EXISTS
        (SELECT 1 FROM credit_score c WHERE c.run_seq = f.run_seq AND c.account_number = f.account_number)
        GROUP BY 1)
SELECT r.run_seq, coalesce(sm.n, 0)::BIGINT AS salary_accounts, coalesce(sf.n, 0)::BIGINT AS eligible,
       coalesce(cs.n, 0)::BIGINT AS scored, coalesce(cs.hi, 0)::BIGINT AS scored_cp_gt_50,
       coalesce(ens.n, 0)::BIGINT AS eligible_not_salary, coalesce(sne.n, 0)::BIGINT AS scored_not_eligible,
       coalesce(ens2.n, 0)::BIGINT AS eligible_not_scored
FROM runs r LEFT JOIN sm USING (run_seq) LEFT JOIN sf USING (run_seq) LEFT JOIN cs USING (run_seq)
LEFT JOIN ens USING (run_seq) LEFT JOIN sne USING (run_seq) LEFT JOIN ens2 USING (run_seq)
"""

ACCOUNT_STATUS_HISTORY_SQL = """
WITH r AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY account_number, updated_at ORDER BY
                    active_flag DESC NULLS LAST, customer_code DESC NULLS LAST, product DESC NULLS LAST,
                    holder_name DESC NULLS LAST, branch_code DESC NULLS LAST, open_date DESC NULLS LAST) AS rn
             FROM (SELECT DISTINCT * FROM account_master)) WHERE rn = 1)
SELECT account_number, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY account_number ORDER BY updated_at) AS valid_to,
       customer_code, active_flag, product,
       lead(updated_at) OVER (PARTITION BY account_number ORDER BY updated_at) IS NULL AS is_current
FROM r
"""

DETECT_SALARY_SQL = f"WITH {_DETECTED_CTE} SELECT * FROM detected"

FILTER_ACCOUNTS_SQL = f"WITH {_FACT_CTE} SELECT * FROM eligible"

BUILD_SALARY_METRICS_SQL = f"WITH {_FACT_CTE} SELECT * FROM metrics"

BUILD_SCORE_FACT_SQL = f"WITH {_FACT_CTE} SELECT * FROM fact"

ASSIGN_SEGMENTS_SQL = f"""WITH {_FACT_CTE}
SELECT account_number, avg_salary, CASE WHEN avg_salary < 25000 THEN 'A' WHEN avg_salary < 50000 THEN 'B'
       WHEN avg_salary < 100000 THEN 'C' ELSE 'D' END AS segment FROM fact"""

SCORE_ACCOUNTS_SQL = f"""WITH {_FACT_CTE},
s AS (SELECT account_number, (sum(amount) * 100)::HUGEINT AS sc, count(*)::HUGEINT AS n FROM dw GROUP BY 1),
x AS (SELECT f.account_number, s.sc, s.n, least(f.salary_months, 12)::HUGEINT AS m,
             (f.min_salary * 100)::HUGEINT AS lo, (f.max_salary * 100)::HUGEINT AS hi
      FROM fact f JOIN s USING (account_number))
SELECT account_number, (((2 * sc + n) // (2 * n))::DECIMAL(38,0) / 100)::DECIMAL(18,2) AS average_salary,
       (((2 * (20000 * m * hi + 240000 * lo) + 48 * hi) // (96 * hi))::DECIMAL(38,0) / 100)::DECIMAL(5,2)
         AS confidence_percentage
FROM x"""

LOAN_OUTCOME_BY_SCORE_SQL = f"""
WITH {_ACCOUNTS_CTE}, loans AS ({LOAD_LOANS_SQL}),
     dated AS (SELECT l.*, (SELECT max(k) FROM range(1, 13) r(k)
                            WHERE DATE '2024-01-01' + to_months(k::INT) <= l.sanction_date) AS run FROM loans l),
     best AS (SELECT run_seq, customer_code, max(confidence_percentage) AS cp
              FROM credit_score JOIN acc USING (account_number) WHERE customer_code IS NOT NULL GROUP BY 1, 2)
SELECT CASE WHEN run IS NULL THEN 'no_run' WHEN b.run_seq IS NULL THEN 'unscored' WHEN cp IS NULL THEN 'null'
            WHEN cp <= 20 THEN 'le20' WHEN cp <= 30 THEN '20_30' WHEN cp <= 40 THEN '30_40' WHEN cp <= 50 THEN '40_50'
            ELSE 'gt50' END AS band,
       count(*) AS loans, count(*) FILTER (WHERE status = 'NPA') AS npa_loans,
       count(*) FILTER (WHERE status = 'NPA') / count(*) AS npa_share,
       sum(sanctioned_amount)::DECIMAL(28,2) AS sanctioned,
       (sum(outstanding_amount) FILTER (WHERE status = 'NPA'))::DECIMAL(28,2) AS npa_outstanding
FROM dated d LEFT JOIN best b ON b.run_seq = d.run AND b.customer_code = d.customer_code GROUP BY 1"""

SALARY_STOP_WATCHLIST_SQL = f"""
WITH {_DETECTED_CTE}, {_ACCOUNTS_CTE}, loans AS ({LOAD_LOANS_SQL}),
     pay AS (SELECT customer_code, max(tran_date) AS last_salary_date, count(DISTINCT salary_month) AS salary_months,
                    avg(amount::DOUBLE) AS average_salary
             FROM detected JOIN acc USING (account_number) WHERE customer_code IS NOT NULL GROUP BY 1),
     owed AS (SELECT customer_code, count(*) AS open_loans, sum(outstanding_amount)::DECIMAL(28,2) AS outstanding
              FROM loans WHERE status <> 'CLOSED' GROUP BY 1),
     lent AS (SELECT customer_code, sum({_LIMIT_SQL})::DECIMAL(28,2) AS latest_limit
              FROM (SELECT DISTINCT * FROM credit_score WHERE run_seq = 12) JOIN acc USING (account_number) GROUP BY 1)
SELECT customer_code, last_salary_date, salary_months, average_salary, open_loans, outstanding, latest_limit
FROM pay JOIN owed USING (customer_code) LEFT JOIN lent USING (customer_code)
WHERE last_salary_date < DATE '2024-11-01'"""

MONITOR_SCORES_SQL = f"""
WITH c AS (SELECT account_number, coalesce({_LIMIT_SQL}, 0) AS lim FROM credit_score WHERE run_seq = 12),
     p AS (SELECT account_number, coalesce({_LIMIT_SQL}, 0) AS lim FROM credit_score WHERE run_seq = 11),
     j AS (SELECT CASE WHEN p.account_number IS NULL THEN 'new' WHEN c.account_number IS NULL THEN 'dropped'
                       WHEN c.lim > p.lim THEN 'raised' WHEN c.lim < p.lim THEN 'lowered' ELSE 'unchanged' END
                  AS category, c.lim AS cl, p.lim AS pl
           FROM c FULL JOIN p ON c.account_number = p.account_number),
     cats AS (SELECT * FROM (VALUES ('new'), ('dropped'), ('raised'), ('lowered'), ('unchanged')) t(category))
SELECT cats.category, count(j.category)::BIGINT AS accounts,
       (coalesce(sum(j.cl), 0) - coalesce(sum(j.pl), 0))::DECIMAL(28,2) AS limit_change
FROM cats LEFT JOIN j USING (category) GROUP BY cats.category
"""

SALARY_FLAG_AGREEMENT_SQL = f"""WITH {_DETECTED_CTE}
SELECT date_trunc('month', l.tran_date)::DATE AS month,
       count(*) FILTER (WHERE l.is_salary = 1 AND d.txn_id IS NOT NULL) AS both,
       count(*) FILTER (WHERE l.is_salary = 1 AND d.txn_id IS NULL) AS tagged_only,
       count(*) FILTER (WHERE l.is_salary = 0 AND d.txn_id IS NOT NULL) AS detected_only,
       count(*) FILTER (WHERE l.is_salary = 0 AND d.txn_id IS NULL) AS neither,
       count(*) FILTER (WHERE l.is_salary IS NULL) AS tag_null
FROM loaded l LEFT JOIN detected d ON l.txn_id = d.txn_id WHERE l.dr_cr = 'C' GROUP BY 1
"""

DISTRIBUTION_MANIFEST_SQL = """
WITH att AS (SELECT g.group_id, list_sort(list('/data/reports/monitor_result/' || m.csv_file_name || '.csv'))
                    AS attachments
             FROM group_table g JOIN monitor_tables m ON g.table_id = m.id GROUP BY 1),
     rec AS (SELECT ug.group_id, list_sort(list(u.email)) AS recipients
             FROM user_group ug JOIN report_users u ON ug.user_id = u.id WHERE u.email IS NOT NULL GROUP BY 1)
SELECT att.group_id, rec.recipients, att.attachments FROM att LEFT JOIN rec USING (group_id)
"""

GROUP_ROUTING_AUDIT_SQL = """
SELECT check_name, items::BIGINT AS items, items = 0 AS passed FROM (
  SELECT 'users_without_email' AS check_name,
         count(*) FILTER (WHERE email IS NULL OR regexp_matches(email, '^\\s*$')) AS items FROM report_users
  UNION ALL SELECT 'shared_emails', count(*) FROM (
         SELECT lower(trim(email)) FROM report_users WHERE email IS NOT NULL AND NOT regexp_matches(email, '^\\s*$')
         GROUP BY 1 HAVING count(DISTINCT id) >= 2)
  UNION ALL SELECT 'unknown_members', count(*) FROM user_group WHERE user_id NOT IN (SELECT id FROM report_users)
  UNION ALL SELECT 'repeated_memberships', count(*) FROM (
         SELECT user_id, group_id FROM user_group GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'groups_without_members', count(DISTINCT group_id) FROM group_table g WHERE NOT EXISTS (
         SELECT 1 FROM user_group ug JOIN report_users u ON ug.user_id = u.id WHERE ug.group_id = g.group_id)
  UNION ALL SELECT 'unknown_exports', count(*) FROM group_table WHERE table_id NOT IN (SELECT id FROM monitor_tables)
  UNION ALL SELECT 'unsubscribed_exports', count(*) FROM monitor_tables
         WHERE id NOT IN (SELECT table_id FROM group_table))
"""

PUBLISH_SCORES_SQL = """
SELECT * FROM credit_score WHERE run_seq = 12 AND EXISTS (
  SELECT 1 FROM check_signal WHERE module = 'scoring' AND task = 'publish' AND flag = 1)
"""

ARCHIVE_RUN_SQL = """
SELECT 'salary_metrics' AS table_name, 12 AS run_seq, count(*) AS row_count FROM salary_metrics WHERE run_seq = 12
UNION ALL SELECT 'score_fact', 12, count(*) FROM score_fact WHERE run_seq = 12
UNION ALL SELECT 'credit_score', 12, count(*) FROM credit_score WHERE run_seq = 12
"""

BACKUP_LAYER_SQL = """
SELECT 'credit_score' AS table_name, 'credit_score_20250101' AS backup_name, count(*) AS row_count
FROM credit_score WHERE run_seq = 12
"""

# The twelve monthly runs in DuckDB: run k ran at 08:00 on the first day of
# month k+1 of 2024 and analyses the 12 months ending with month k.
_RUNS_CTE = """runs AS (
  SELECT k::INT AS run_seq,
         make_timestamp(2024 + k // 12, k % 12 + 1, 1, 8, 0, 0) AS run_ts,
         (make_date(2024, k, 1) - INTERVAL 11 MONTH)::DATE AS s,
         last_day(make_date(2024, k, 1)) AS e
  FROM range(1, 13) t(k))"""

_THRESHOLDS = (20, 30, 40, 50)

_STAGE_SQL = "\n  UNION ALL ".join(
    [f"SELECT r.run_seq, '{d}' AS d, (SELECT count(*) FROM {t} x WHERE x.run_seq = r.run_seq)::VARCHAR AS v FROM runs r"
     for d, t in (("salary_accounts", "salary_metrics"), ("eligible_for_analysis", "score_fact"),
                  ("eligible_for_loan", "cs"))]
    + [f"SELECT r.run_seq, 'eligible_for_loan_cp_gt_{t}', (SELECT count(*) FROM cs x WHERE x.run_seq = r.run_seq "
       f"AND x.cp > {t})::VARCHAR FROM runs r" for t in _THRESHOLDS]
    + ["SELECT r.run_seq, 'max_disbursement', (SELECT sum(lim)::DECIMAL(28,2)::VARCHAR FROM cs x "
       "WHERE x.run_seq = r.run_seq) FROM runs r"]
    + [f"SELECT r.run_seq, 'max_disbursement_cp_gt_{t}', (SELECT sum(lim)::DECIMAL(28,2)::VARCHAR FROM cs x "
       f"WHERE x.run_seq = r.run_seq AND x.cp > {t}) FROM runs r" for t in _THRESHOLDS])

_KPI_LOG_CTES = f"""{_RUNS_CTE},
lc AS (SELECT DISTINCT customer_code FROM loan_facts WHERE customer_code IS NOT NULL),
cs AS (SELECT run_seq, confidence_percentage AS cp, {_LIMIT_SQL} AS lim FROM credit_score),
raw AS (
  SELECT 'accounts_in_master' AS d, count(DISTINCT account_number) AS n FROM account_master
  UNION ALL SELECT 'accounts_in_transactions', count(DISTINCT account_number) FROM txn_base
  UNION ALL SELECT 'accounts_in_balances', count(DISTINCT account_number) FROM balance_summary
  UNION ALL SELECT 'customers_with_loan', count(*) FROM lc
  UNION ALL SELECT 'active_accounts', count(DISTINCT account_number) FILTER (WHERE active_flag = 1) FROM account_master
  UNION ALL SELECT 'salary_accounts_with_loan', count(DISTINCT t.account_number)
         FROM txn_base t JOIN account_master a ON t.account_number = a.account_number
         JOIN lc ON a.customer_code = lc.customer_code WHERE t.is_salary = 1),
win AS (
  SELECT r.run_seq, 'transactions_in_window' AS d,
         (SELECT count(*) FROM txn_base t WHERE t.tran_date BETWEEN r.s AND r.e) AS n FROM runs r
  UNION ALL SELECT r.run_seq, 'balances_in_window',
         (SELECT count(*) FROM balance_summary b WHERE b.tran_date BETWEEN r.s AND r.e) FROM runs r),
stage AS (
  {_STAGE_SQL}),
log AS (
  SELECT run_seq, 'run_date' AS description, NULL::VARCHAR AS label, strftime(run_ts, '%Y-%m-%d %H:%M:%S') AS value
  FROM runs
  UNION ALL SELECT run_seq, 'analysis_date_range', NULL, strftime(s, '%Y-%m-%d') || '-to-' || strftime(e, '%Y-%m-%d')
  FROM runs
  UNION ALL SELECT r.run_seq, raw.d, NULL, raw.n::VARCHAR FROM runs r CROSS JOIN raw
  UNION ALL SELECT run_seq, d, NULL, n::VARCHAR FROM win
  UNION ALL SELECT run_seq, d, NULL, v FROM stage
  UNION ALL SELECT run_seq, 'eligible_by_product', product, count(*)::VARCHAR FROM score_fact
  WHERE run_seq BETWEEN 1 AND 12 GROUP BY run_seq, product)"""

KPI_RUN_LOG_SQL = f"WITH {_KPI_LOG_CTES} SELECT run_seq, description, label, value FROM log"


def _kpi_diff_sql(newer: str, older: str) -> str:
    return (f"CASE WHEN description = 'run_date' THEN date_diff('day', try_cast({older} AS TIMESTAMP)::DATE, "
            f"try_cast({newer} AS TIMESTAMP)::DATE)::DECIMAL(29,2) "
            f"WHEN description = 'analysis_date_range' THEN NULL "
            f"ELSE (try_cast({newer} AS DECIMAL(28,2)) - try_cast({older} AS DECIMAL(28,2)))::DECIMAL(29,2) END")


KPI_HISTORY_SQL = f"""WITH {_KPI_LOG_CTES},
keys AS (SELECT DISTINCT description, label FROM log WHERE run_seq IN (10, 11, 12)),
h AS (SELECT k.description, k.label,
        (SELECT value FROM log l WHERE l.run_seq = 12 AND l.description = k.description
           AND l.label IS NOT DISTINCT FROM k.label) AS this_run,
        (SELECT value FROM log l WHERE l.run_seq = 11 AND l.description = k.description
           AND l.label IS NOT DISTINCT FROM k.label) AS last1_run,
        (SELECT value FROM log l WHERE l.run_seq = 10 AND l.description = k.description
           AND l.label IS NOT DISTINCT FROM k.label) AS last2_run
      FROM keys k)
SELECT description, label, this_run, last1_run, last2_run,
       {_kpi_diff_sql("this_run", "last1_run")} AS diff_this_last1,
       {_kpi_diff_sql("last1_run", "last2_run")} AS diff_last1_last2
FROM h WHERE this_run IS NOT NULL OR last1_run IS NOT NULL OR last2_run IS NOT NULL
"""

_CP_SLOT_NAMES = ("cp_this", "cp_last1", "cp_last2", "cp_last3", "cp_last4")

_LIMIT_SLOT_NAMES = ("limit_this", "limit_last1", "limit_last2", "limit_last3", "limit_last4")

_DATE_SLOT_NAMES = ("this_run_date", "last1_run_date", "last2_run_date", "last3_run_date", "last4_run_date")


def _score_history_sql(last: int, scores: str = "credit_score") -> str:
    """The score history after run ``last``: slot i holds run last - i.

    A row exists while some cp or limit of the last five runs is non-NULL; a run's date
    survives only if the row existed after every run from that run to the last.
    """
    return f"""
WITH s AS (SELECT account_number AS a, run_seq AS r, confidence_percentage AS cp, {_LIMIT_SQL} AS lim
           FROM {scores} WHERE run_seq BETWEEN 1 AND {last}),
ex AS (SELECT DISTINCT s.a, j.j FROM s JOIN range(1, {last + 1}) j(j) ON s.r BETWEEN j.j - 4 AND j.j
       WHERE s.cp IS NOT NULL OR s.lim IS NOT NULL),
acc AS (SELECT a FROM ex WHERE j = {last}),
slots AS (
  SELECT acc.a AS account_number,
         {", ".join(f"max(s.cp) FILTER (WHERE s.r = {last - i}) AS {c}" for i, c in enumerate(_CP_SLOT_NAMES))},
         {", ".join(f"max(s.lim) FILTER (WHERE s.r = {last - i}) AS {c}" for i, c in enumerate(_LIMIT_SLOT_NAMES))},
         {", ".join(
             f"CASE WHEN count(s.r) FILTER (WHERE s.r = {last - i}) > 0 AND "
             f"(SELECT count(*) FROM ex WHERE ex.a = acc.a AND ex.j BETWEEN {last - i} AND {last}) = {i + 1} "
             f"THEN make_timestamp(2024 + {last - i} // 12, {last - i} % 12 + 1, 1, 8, 0, 0) END AS {c}"
             for i, c in enumerate(_DATE_SLOT_NAMES))}
  FROM acc LEFT JOIN s ON s.a = acc.a GROUP BY acc.a),
n AS (SELECT *, {" + ".join(f"({c} IS NOT NULL)::INT" for c in _CP_SLOT_NAMES)} AS k FROM slots)
SELECT account_number, {", ".join(_CP_SLOT_NAMES)}, {", ".join(_LIMIT_SLOT_NAMES)}, {", ".join(_DATE_SLOT_NAMES)},
       CASE WHEN k > 0 THEN ({" + ".join(f"coalesce({c}::DOUBLE, 0)" for c in _CP_SLOT_NAMES)}) / k END AS avg_cp,
       CASE WHEN k > 0 THEN ({" + ".join(f"coalesce({c}::DOUBLE, 0)" for c in _LIMIT_SLOT_NAMES)}) / k END
         AS avg_limit
FROM n
"""


SCORE_HISTORY_SQL = _score_history_sql(12)

# Run 13 scores the accounts anew over the window from February 2024 to January 2025.
DAILY_SCORING_RUN_SQL = _score_history_sql(13, f"""(
  SELECT run_seq, account_number, average_salary, confidence_percentage FROM credit_score
  UNION ALL SELECT 13, account_number, average_salary, confidence_percentage
  FROM ({SCORE_ACCOUNTS_SQL.replace(_WINDOW_SQL, "BETWEEN DATE '2024-02-01' AND DATE '2025-01-31'")}))""")


def _for_run(sql: str, run: int, posted_in_time: bool = False) -> str:
    """A scoring statement with the window of ``run``, over what that run could see."""
    first, last = (f"(DATE '2024-01-01' + to_months({run - 12}))::DATE", f"(DATE '2024-01-01' + to_months({run}))::DATE - 1")
    sql = (sql.replace(_WINDOW_SQL, f"BETWEEN {first} AND {last}")
           .replace("dr_cr = 'C' AND amount > 0", f"dr_cr = 'C' AND amount > 0 AND tran_date <= {last}"))
    if posted_in_time:
        sql = sql.replace("FROM txn_base", f"FROM txn_base WHERE posted_at < {last} + 1 + INTERVAL 8 HOUR")
    return sql


SCORING_BACKFILL_SQL = "\nUNION ALL ".join(_for_run(f"""
SELECT {run} AS run_seq, account_number, product, segment, salary_months, avg_balance, has_loan, average_salary,
       confidence_percentage, ({_LIMIT_SQL})::DECIMAL(18,2) AS loan_limit
FROM ({BUILD_SCORE_FACT_SQL}) JOIN (SELECT account_number, segment FROM ({ASSIGN_SEGMENTS_SQL})) USING (account_number)
     JOIN ({SCORE_ACCOUNTS_SQL}) USING (account_number)""", run) for run in range(1, 13))

LATE_DATA_SCORE_IMPACT_SQL = "\nUNION ALL ".join(f"""
SELECT {run} AS run_seq, count(k.account_number) AS known_scored, count(f.account_number) AS final_scored,
       count(*) FILTER (WHERE k.account_number IS NULL) AS gained, count(*) FILTER (WHERE f.account_number IS NULL) AS lost,
       count(*) FILTER (WHERE k.average_salary <> f.average_salary OR k.cp <> f.cp) AS changed,
       count(*) FILTER (WHERE k.average_salary = f.average_salary AND k.cp = f.cp) AS unchanged,
       (coalesce(sum(f.lim), 0) - coalesce(sum(k.lim), 0))::DECIMAL(28,2) AS limit_change
FROM (SELECT *, confidence_percentage AS cp, {_LIMIT_SQL} AS lim FROM ({_for_run(SCORE_ACCOUNTS_SQL, run, True)})) k
     FULL JOIN (SELECT *, confidence_percentage AS cp, {_LIMIT_SQL} AS lim FROM ({_for_run(SCORE_ACCOUNTS_SQL, run)})) f
     ON k.account_number = f.account_number""" for run in range(1, 13))

SALARY_DETECTION_BACKTEST_SQL = "\nUNION ALL ".join(_for_run(f"""
SELECT {run} AS run_seq, count(*) FILTER (WHERE d IS NOT NULL AND t IS NOT NULL) AS both,
       count(*) FILTER (WHERE t IS NULL) AS detected_only, count(*) FILTER (WHERE d IS NULL) AS tagged_only,
       avg(d) FILTER (WHERE t IS NULL) AS detected_only_salary, avg(t) FILTER (WHERE d IS NULL) AS tagged_only_salary
FROM (WITH {_DETECTED_CTE}
      SELECT d, t FROM (SELECT account_number, avg(amount::DOUBLE) AS d FROM detected WHERE tran_date {_WINDOW_SQL} GROUP BY 1)
      FULL JOIN (SELECT account_number, avg(amount::DOUBLE) AS t FROM credits
                 WHERE is_salary = 1 AND tran_date {_WINDOW_SQL} GROUP BY 1) USING (account_number))""", run)
    for run in range(1, 13))

# Run 9 is scored anew; all other runs keep their published scores.
REPUBLISH_CORRECTED_RUN_SQL = _score_history_sql(12, f"""(
  SELECT run_seq, account_number, average_salary, confidence_percentage FROM credit_score WHERE run_seq <> 9
  UNION ALL SELECT 9, account_number, average_salary, confidence_percentage
  FROM ({_for_run(SCORE_ACCOUNTS_SQL, 9)}))""")

BALANCE_AT_SALARY_SQL = f"""WITH {_DETECTED_CTE},
{_BALANCES_CTE}
SELECT d.txn_id, d.account_number, d.tran_date, d.amount, lb.tran_date AS balance_date, lb.balance
FROM detected d ASOF LEFT JOIN lb ON d.account_number = lb.account_number AND d.tran_date > lb.tran_date"""

SCORE_HISTORY_REBUILD_CHECK_SQL = f"""
WITH r AS ({SCORE_HISTORY_SQL}),
     k AS (SELECT *, count(*) OVER (PARTITION BY account_number) AS n FROM score_history_kept
           QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY this_run_date) = 1),
     j AS (SELECT coalesce(r.account_number, k.account_number) AS account_number, k.n, r.account_number AS replayed,
                  list_sort(list_filter([{", ".join(
                      f"CASE WHEN r.{c} IS DISTINCT FROM k.{c} THEN '{c}' END"
                      for c in (*_CP_SLOT_NAMES, *_LIMIT_SLOT_NAMES, *_DATE_SLOT_NAMES))},
                      {", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM k.{c} AND NOT coalesce(abs(r.{c} - k.{c}) <= 0.005, false) THEN '{c}' END"
                                 for c in ("avg_cp", "avg_limit"))}], lambda x: x IS NOT NULL)) AS names
           FROM r FULL JOIN k ON r.account_number = k.account_number)
SELECT account_number, status, CASE WHEN status = 'different' THEN names END AS differing_columns
FROM (SELECT *, CASE WHEN n > 1 THEN 'repeated' WHEN n IS NULL THEN 'missing' WHEN replayed IS NULL THEN 'extra'
                     WHEN len(names) > 0 THEN 'different' END AS status FROM j)
WHERE status IS NOT NULL"""

RECONCILE_ROWS_SQL = f"""WITH {_LOADED_TXN_CTE},
s AS (SELECT txn_id, count(*) AS source_rows, sum(coalesce(amount, 0)) AS amount,
             count(DISTINCT row(account_number, tran_date, posted_at, amount, dr_cr, tran_code, narration, channel, is_salary)) AS versions,
             min(dr_cr) AS dr_cr FROM txn_base GROUP BY txn_id)
SELECT txn_id, reason, source_rows, loaded_rows, amount_diff FROM (
  SELECT s.txn_id, CASE WHEN l.txn_id IS NULL THEN 'invalid' WHEN versions > 1 THEN 'corrected' WHEN source_rows > 1 THEN 'repeated'
                        WHEN s.dr_cr <> l.dr_cr THEN 'normalised' END AS reason,
         source_rows, (l.txn_id IS NOT NULL)::INT AS loaded_rows, (s.amount - coalesce(l.amount, 0))::DECIMAL(28,2) AS amount_diff
  FROM s LEFT JOIN loaded l ON s.txn_id = l.txn_id)
WHERE reason IS NOT NULL"""

SALARY_SURVIVAL_SQL = f"""WITH {_DETECTED_CTE},
a AS (SELECT date_diff('month', min(salary_month), max(salary_month)) + 1 AS months, max(salary_month) < DATE '2024-11-01' AS over,
             sum(amount) AS total, count(*) AS n FROM detected GROUP BY account_number),
g AS (SELECT months, over, CASE WHEN total < 25000 * n THEN 'A' WHEN total < 50000 * n THEN 'B' WHEN total < 100000 * n THEN 'C'
                                ELSE 'D' END AS segment FROM a),
m AS (SELECT segment, unnest(range(1, max(months) + 1)) AS month_no FROM g GROUP BY segment),
t AS (SELECT m.segment, month_no, count(*) AS at_risk, count(*) FILTER (WHERE over AND months = month_no) AS ended
      FROM m JOIN g ON m.segment = g.segment AND months >= month_no GROUP BY ALL)
SELECT segment, month_no::INT AS month_no, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY segment ORDER BY month_no) AS survival FROM t"""

# Earliest posting of each salary transaction; the moments at which salaries arrived; those without one in the next 45 days.
SALARY_ARRIVAL_ALERTS_SQL = """
WITH a AS (SELECT account_number, min(posted_at) AS posted FROM txn_base
           WHERE is_salary = 1 AND account_number IS NOT NULL AND amount > 0 AND upper(trim(dr_cr)) IN ('C', 'CR')
           GROUP BY account_number, txn_id),
     m AS (SELECT account_number, posted, count(*) AS n FROM a GROUP BY ALL),
     r AS (SELECT account_number, posted, sum(n) OVER w AS arrivals, lead(posted) OVER w AS later FROM m
           WINDOW w AS (PARTITION BY account_number ORDER BY posted))
SELECT account_number, posted AS last_arrival, posted + INTERVAL 1080 HOUR AS alert_at, arrivals::BIGINT AS arrivals FROM r
WHERE arrivals >= 3 AND coalesce(later > posted + INTERVAL 1080 HOUR, true)
  AND posted + INTERVAL 1080 HOUR < least(TIMESTAMP '2025-01-01', (SELECT max(posted_at) FROM txn_base))"""
