-- Each hire with the contracts in force at its start from the manager's company to the recruiter side.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (
  SELECT hr.*, s.job_posting_id, s.recruiter_person_id, s.creation_date AS sub_created,
         p.company_id AS pc, p.hiring_manager_person_id AS pm, p.creation_date AS posting_created,
         coalesce(p.posting_effective_date, p.creation_date) AS posted_at
  FROM hire hr
  JOIN s ON s.submission_id = hr.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id),
x AS (
  SELECT h.hire_id, h.hire_date, mp.company_id AS mc, rp.person_id AS rpid, rp.company_id AS rc
  FROM h LEFT JOIN person mp ON mp.person_id = h.pm
  LEFT JOIN person rp ON rp.person_id = h.recruiter_person_id)
SELECT DISTINCT x.hire_id, c.contract_id, c.contract_id IS NOT NULL AS vendor_contract
FROM x LEFT JOIN contract c
  ON c.source_party_id = x.mc AND c.target_party_id IN (x.rpid, x.rc)
 AND c.start_date <= x.hire_date AND x.hire_date <= c.end_date
