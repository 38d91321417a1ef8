-- Signed balance and distinct line count per account company and chart type.
WITH l AS (SELECT DISTINCT * FROM ledger_entry)
SELECT account_company_id, account_chart_type_id,
       CAST(sum(CASE WHEN account_type_code = 'D' THEN amount ELSE -amount END) AS DECIMAL(28,2)) AS balance,
       CAST(count(DISTINCT entry_id) AS BIGINT) AS line_count
FROM l
GROUP BY account_company_id, account_chart_type_id
