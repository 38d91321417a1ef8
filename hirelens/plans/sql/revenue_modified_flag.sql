-- Hires whose submission's distinct transactions carry a positive revenue-modification total.
WITH tx AS (SELECT DISTINCT transaction_id, submission_id, revmod FROM ledger_entry),
rm AS (SELECT submission_id, sum(revmod) AS total FROM tx GROUP BY submission_id)
SELECT h.hire_id, CASE WHEN rm.total > 0 THEN 'TRUE' ELSE '' END AS revmod_flag
FROM hire h LEFT JOIN rm ON rm.submission_id = h.submission_id
