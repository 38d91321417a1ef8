-- Per submission, the placement transaction with the highest id, its type and date.
WITH tx AS (SELECT DISTINCT transaction_id, transaction_type_id, submission_id, transaction_date
            FROM ledger_entry
            WHERE submission_id IS NOT NULL AND transaction_type_id IN (6, 24, 25, 26, 27, 29, 36, 40))
SELECT submission_id, transaction_id, transaction_type_id, transaction_date
FROM tx
WHERE transaction_id = (SELECT max(t2.transaction_id) FROM tx t2 WHERE t2.submission_id = tx.submission_id)
