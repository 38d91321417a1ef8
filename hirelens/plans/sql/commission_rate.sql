-- Commission fraction per award row and contract: override if the contract started before the submission.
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
   AND c.start_date <= a.sub_created AND a.sub_created <= c.end_date)
SELECT hire_message_id, contract_id,
       CAST(CASE WHEN contract_id IS NOT NULL AND commission_override IS NOT NULL AND cstart < sub_created
                 THEN commission_override
                 WHEN retained_flag = 'Y' THEN 0.2500 ELSE 0.2000 END AS DECIMAL(5,4)) AS commission
FROM mc
