-- Net employer spend per submission: signed employer-side lines of fee-bearing transactions.
WITH l AS (SELECT DISTINCT * FROM ledger_entry)
SELECT l.submission_id,
       CAST(sum(CASE WHEN l.account_type_code = 'D' THEN l.amount ELSE -l.amount END) AS DECIMAL(28,2)) AS employer_spend
FROM l JOIN company c ON c.company_id = l.account_company_id AND c.company_type_code = 'E'
WHERE l.submission_id IS NOT NULL
  AND l.transaction_type_id IN (6, 12, 24, 25, 26, 27, 29, 30, 31, 32, 33, 36)
  AND l.account_chart_type_id IN (1, 2, 4)
GROUP BY l.submission_id
