-- Retainer already paid on each award row's retained posting.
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
l AS (SELECT DISTINCT * FROM ledger_entry WHERE transaction_type_id = 35)
SELECT a.hire_message_id,
  CAST(CASE WHEN a.retained_flag IS DISTINCT FROM 'Y' THEN 0
            WHEN co.retained_gross_up_flag = 'Y' THEN
              (SELECT sum(amount) FROM l WHERE l.job_posting_id = a.job_posting_id AND l.account_company_id = a.rc)
            ELSE (SELECT sum(amount) FROM l WHERE l.job_posting_id = a.job_posting_id AND l.account_company_id = a.pc
                                             AND l.chart_lookup_id <> 4200) END AS DECIMAL(28,2)) AS retainer_company,
  CAST(CASE WHEN a.retained_flag IS DISTINCT FROM 'Y' THEN 0
            WHEN co.retained_gross_up_flag = 'Y' THEN
              (SELECT sum(amount) FROM l WHERE l.job_posting_id = a.job_posting_id AND l.account_company_id = a.rc)
            ELSE (SELECT sum(amount) FROM l WHERE l.job_posting_id = a.job_posting_id AND l.account_company_id = a.pc
                                             AND l.chart_lookup_id IN (1100, 2200, 2300)) END AS DECIMAL(28,2)) AS retainer_recruiter
FROM a LEFT JOIN company co ON co.company_id = a.pc
