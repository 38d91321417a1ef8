-- Placement label per award row, contract and placement transaction type of the submission.
WITH s AS (SELECT DISTINCT * FROM submission),
a AS (
  SELECT hm.hire_message_id, hm.message_id, s.submission_id, s.creation_date AS sub_created,
         p.job_posting_id, p.company_id AS pc, p.hiring_manager_person_id AS pm,
         pr.person_id AS rp, pr.company_id AS rc, pr.initial_activation_date AS act,
         p.retained_flag, p.workflow_handler_name
  FROM hire_message hm
  JOIN message m ON m.message_id = hm.message_id
  JOIN s ON s.submission_id = hm.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id
  JOIN person pr ON pr.person_id = s.recruiter_person_id
  WHERE p.workflow_handler_name IS NOT NULL
    AND p.workflow_handler_name NOT IN ('ContractPosting', 'AtsManualContractPosting')),
mc AS (
  SELECT DISTINCT a.*, c.contract_id, c.start_date AS cstart, c.commission_override
  FROM a LEFT JOIN contract c
    ON ((c.source_party_id IN (a.pc, a.pm) AND c.target_party_id IN (a.rp, a.rc))
        OR (c.target_party_id IN (a.pc, a.pm) AND c.source_party_id IN (a.rp, a.rc)))
   AND c.start_date <= a.sub_created AND a.sub_created <= c.end_date),
t AS (SELECT submission_id, transaction_type_id, max(transaction_id) AS transaction_id
      FROM ledger_entry
      WHERE submission_id IS NOT NULL AND transaction_type_id IN (6, 24, 25, 26, 27, 29, 36, 40)
      GROUP BY submission_id, transaction_type_id),
x AS (SELECT mc.*, t.transaction_id, t.transaction_type_id,
             CAST(mc.sub_created AS DATE) - CAST(mc.act AS DATE) AS d
      FROM mc LEFT JOIN t ON t.submission_id = mc.submission_id)
SELECT hire_message_id, contract_id, transaction_id, transaction_type_id,
  CASE WHEN transaction_type_id = 6 AND d < 15 AND act < TIMESTAMP '2008-02-01'
            AND sub_created > TIMESTAMP '2007-02-01' THEN '100% Quick Draw'
       WHEN transaction_type_id = 6 AND d < 15 AND act > TIMESTAMP '2008-02-01'
            AND act < TIMESTAMP '2010-07-24' THEN '97% Quick Draw'
       WHEN transaction_type_id = 6 AND contract_id IS NOT NULL AND d > 14 AND cstart < sub_created THEN 'Special Contract'
       WHEN transaction_type_id = 24 THEN '97% Quick Draw'
       WHEN transaction_type_id = 25 THEN 'Special Contract'
       WHEN transaction_type_id = 26 THEN 'Employer Gets Discount'
       WHEN transaction_type_id = 27 THEN 'Multi-fill Deal'
       WHEN transaction_type_id = 29 THEN 'Payout Override'
       WHEN transaction_type_id = 36 THEN 'Retained'
       WHEN transaction_type_id IS NULL THEN 'Not Processed Yet'
       WHEN transaction_type_id = 40 THEN 'Split'
       WHEN transaction_type_id = 6 THEN 'Standard Terms'
       ELSE 'Unknown' END AS placement_type
FROM x
