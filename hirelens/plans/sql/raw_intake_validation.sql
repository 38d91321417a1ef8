-- Per raw table: rows read, distinct rows, NULL first column and conflicting first-column values.
SELECT 'company' AS table_name,
       (SELECT count(*) FROM company) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM company)) AS distinct_rows,
       (SELECT count(*) FROM company WHERE company_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT company_id FROM (SELECT DISTINCT * FROM company) d
                              WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'person' AS table_name,
       (SELECT count(*) FROM person) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM person)) AS distinct_rows,
       (SELECT count(*) FROM person WHERE person_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT person_id FROM (SELECT DISTINCT * FROM person) d
                              WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'job_posting' AS table_name,
       (SELECT count(*) FROM job_posting) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_posting)) AS distinct_rows,
       (SELECT count(*) FROM job_posting WHERE job_posting_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT job_posting_id FROM (SELECT DISTINCT * FROM job_posting) d
                              WHERE job_posting_id IS NOT NULL GROUP BY job_posting_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'submission' AS table_name,
       (SELECT count(*) FROM submission) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM submission)) AS distinct_rows,
       (SELECT count(*) FROM submission WHERE submission_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT submission_id FROM (SELECT DISTINCT * FROM submission) d
                              WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'submission_status_history' AS table_name,
       (SELECT count(*) FROM submission_status_history) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM submission_status_history)) AS distinct_rows,
       (SELECT count(*) FROM submission_status_history WHERE submission_status_history_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT submission_status_history_id FROM (SELECT DISTINCT * FROM submission_status_history) d
                              WHERE submission_status_history_id IS NOT NULL GROUP BY submission_status_history_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'hire_message' AS table_name,
       (SELECT count(*) FROM hire_message) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM hire_message)) AS distinct_rows,
       (SELECT count(*) FROM hire_message WHERE hire_message_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT hire_message_id FROM (SELECT DISTINCT * FROM hire_message) d
                              WHERE hire_message_id IS NOT NULL GROUP BY hire_message_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'message' AS table_name,
       (SELECT count(*) FROM message) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM message)) AS distinct_rows,
       (SELECT count(*) FROM message WHERE message_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT message_id FROM (SELECT DISTINCT * FROM message) d
                              WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'hire' AS table_name,
       (SELECT count(*) FROM hire) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM hire)) AS distinct_rows,
       (SELECT count(*) FROM hire WHERE hire_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT hire_id FROM (SELECT DISTINCT * FROM hire) d
                              WHERE hire_id IS NOT NULL GROUP BY hire_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'payment' AS table_name,
       (SELECT count(*) FROM payment) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payment)) AS distinct_rows,
       (SELECT count(*) FROM payment WHERE hire_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT hire_id FROM (SELECT DISTINCT * FROM payment) d
                              WHERE hire_id IS NOT NULL GROUP BY hire_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'ledger_entry' AS table_name,
       (SELECT count(*) FROM ledger_entry) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_entry)) AS distinct_rows,
       (SELECT count(*) FROM ledger_entry WHERE entry_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT entry_id FROM (SELECT DISTINCT * FROM ledger_entry) d
                              WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'contract' AS table_name,
       (SELECT count(*) FROM contract) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM contract)) AS distinct_rows,
       (SELECT count(*) FROM contract WHERE contract_id IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT contract_id FROM (SELECT DISTINCT * FROM contract) d
                              WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'conversion_rate' AS table_name,
       (SELECT count(*) FROM conversion_rate) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM conversion_rate)) AS distinct_rows,
       (SELECT count(*) FROM conversion_rate WHERE source_currency_code IS NULL) AS null_first_column,
       (SELECT count(*) FROM (SELECT source_currency_code FROM (SELECT DISTINCT * FROM conversion_rate) d
                              WHERE source_currency_code IS NOT NULL GROUP BY source_currency_code HAVING count(*) > 1)) AS conflicting_keys
