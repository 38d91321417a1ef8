-- Contract terms at the start date and vendor type from the placement type of each hire.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (
  SELECT hr.*, s.job_posting_id, s.recruiter_person_id, s.creation_date AS sub_created,
         p.company_id AS pc, p.hiring_manager_person_id AS pm, p.creation_date AS posting_created,
         coalesce(p.posting_effective_date, p.creation_date) AS posted_at
  FROM hire hr
  JOIN s ON s.submission_id = hr.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id),
x AS (
  SELECT h.hire_id, h.submission_id, h.hire_date, h.sub_created, mp.company_id AS mc,
         rp.person_id AS rpid, rp.company_id AS rc, rp.initial_activation_date AS act
  FROM h LEFT JOIN person mp ON mp.person_id = h.pm
  LEFT JOIN person rp ON rp.person_id = h.recruiter_person_id),
at_start AS (
  SELECT DISTINCT x.hire_id, c.contract_id
  FROM x LEFT JOIN contract c
    ON c.source_party_id = x.mc AND c.target_party_id IN (x.rpid, x.rc)
   AND c.start_date <= x.hire_date AND x.hire_date <= c.end_date),
tx AS (SELECT DISTINCT transaction_id, transaction_type_id, submission_id FROM ledger_entry
       WHERE submission_id IS NOT NULL AND transaction_type_id IN (6, 24, 25, 26, 27, 29, 36, 40)),
latest AS (SELECT submission_id, transaction_type_id AS ttype FROM tx
           WHERE transaction_id = (SELECT max(t2.transaction_id) FROM tx t2 WHERE t2.submission_id = tx.submission_id)),
lab AS (
  SELECT x.hire_id,
    CASE WHEN l.ttype = 6 AND CAST(x.sub_created AS DATE) - CAST(x.act AS DATE) < 15
              AND x.act < TIMESTAMP '2008-02-01' AND x.sub_created > TIMESTAMP '2007-02-01' THEN '100% Quick Draw'
         WHEN l.ttype = 6 AND CAST(x.sub_created AS DATE) - CAST(x.act AS DATE) < 15
              AND x.act > TIMESTAMP '2008-02-01' AND x.act < TIMESTAMP '2010-07-24' THEN '97% Quick Draw'
         WHEN l.ttype = 6 AND CAST(x.sub_created AS DATE) - CAST(x.act AS DATE) > 14
              AND EXISTS (SELECT 1 FROM contract c WHERE c.source_party_id = x.mc
                          AND c.target_party_id IN (x.rpid, x.rc)
                          AND c.start_date <= x.sub_created AND x.sub_created <= c.end_date
                          AND c.start_date < x.sub_created) THEN 'Special Contract'
         WHEN l.ttype = 24 THEN '97% Quick Draw'
         WHEN l.ttype = 25 THEN 'Special Contract'
         WHEN l.ttype = 26 THEN 'Employer Gets Discount'
         WHEN l.ttype = 27 THEN 'Multi-fill Deal'
         WHEN l.ttype = 29 THEN 'Payout Override'
         WHEN l.ttype = 36 THEN 'Retained'
         WHEN l.ttype IS NULL THEN 'Not Processed Yet'
         WHEN l.ttype = 40 THEN 'Split'
         WHEN l.ttype = 6 THEN 'Standard Terms'
         ELSE 'Unknown' END AS placement_type
  FROM x LEFT JOIN latest l ON l.submission_id = x.submission_id)
SELECT s.hire_id, s.contract_id,
       CASE WHEN s.contract_id IS NOT NULL THEN 'Preferred' ELSE 'Marketplace' END AS contract_terms,
       lab.placement_type,
       CASE lab.placement_type WHEN 'Special Contract' THEN 'Preferred'
                               WHEN 'Standard Terms' THEN 'Marketplace'
                               WHEN 'Multi-fill Deal' THEN 'Marketplace'
                               ELSE lab.placement_type END AS vendor_type
FROM at_start s JOIN lab ON lab.hire_id = s.hire_id
