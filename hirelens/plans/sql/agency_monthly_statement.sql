-- Monthly balances of agencies: every month from a group's first line to the latest line of all.
WITH l AS (
  SELECT DISTINCT e.entry_id, e.account_company_id AS company_id, CAST(date_trunc('month', e.transaction_date) AS DATE) AS month,
         (SELECT upper(trim(h.currency_code)) FROM hire h WHERE h.submission_id = e.submission_id ORDER BY h.hire_id LIMIT 1) AS currency_code,
         coalesce(CASE WHEN e.account_type_code = 'D' THEN -e.amount ELSE e.amount END, 0) AS moved
  FROM ledger_entry e JOIN company c ON c.company_id = e.account_company_id AND c.company_type_code = 'R'
  WHERE e.chart_display_flag = 'Y'),
months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM l), (SELECT max(month) FROM l), INTERVAL 1 MONTH)) AS DATE) AS month),
groups AS (SELECT company_id, currency_code, min(month) AS first FROM l GROUP BY ALL)
SELECT g.company_id, g.currency_code, m.month, count(l.entry_id) FILTER (WHERE l.month = m.month) AS lines,
       coalesce(sum(l.moved) FILTER (WHERE l.month < m.month), 0) AS opening_balance,
       coalesce(sum(l.moved) FILTER (WHERE l.month = m.month AND l.moved > 0), 0) AS earned,
       coalesce(sum(l.moved) FILTER (WHERE l.month = m.month AND l.moved < 0), 0) AS deducted,
       coalesce(sum(l.moved), 0) AS closing_balance
FROM groups g JOIN months m ON m.month >= g.first
JOIN l ON l.company_id = g.company_id AND l.currency_code IS NOT DISTINCT FROM g.currency_code AND l.month <= m.month
GROUP BY g.company_id, g.currency_code, m.month
