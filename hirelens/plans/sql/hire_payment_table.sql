-- The stored hire payment table: timeliness, both statuses and the revenue-modified flag.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (
  SELECT hr.*, s.job_posting_id, s.recruiter_person_id, s.creation_date AS sub_created,
         p.company_id AS pc, p.hiring_manager_person_id AS pm, p.creation_date AS posting_created,
         coalesce(p.posting_effective_date, p.creation_date) AS posted_at
  FROM hire hr
  JOIN s ON s.submission_id = hr.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id),
pd AS (SELECT DISTINCT * FROM payment),
pay AS (
  SELECT h.hire_id, h.hire_date, h.creation_date AS hire_created, mp.company_id AS manager_company_id,
         co.payment_term AS term, pd.payment_status, pd.count_as_on_time, pd.last_payment_date,
         h.hire_date + to_days(co.payment_term) AS on_time_date,
         CASE WHEN co.payment_term IS NOT NULL THEN h.hire_date + to_days(greatest(co.payment_term, 60)) END AS due_date
  FROM h
  JOIN person mp ON mp.person_id = h.pm
  JOIN company co ON co.company_id = mp.company_id
  JOIN pd ON pd.hire_id = h.hire_id),
st AS (
  SELECT pay.*,
    CASE WHEN payment_status = 'P' THEN
           CASE WHEN count_as_on_time = 'Y' OR hire_date IS NULL THEN 'Paid - On Time'
                WHEN last_payment_date > on_time_date THEN 'Paid - Late'
                ELSE 'Paid - On Time' END
         WHEN payment_status = 'R' THEN 'Refunded'
         WHEN payment_status = 'U' THEN 'Unpaid' END AS unadjusted_status,
    CASE WHEN payment_status = 'P' AND count_as_on_time = 'Y' THEN 'Paid - On Time'
         WHEN payment_status = 'P' AND count_as_on_time = 'N' AND last_payment_date <= hire_created THEN 'Paid - On Time'
         WHEN payment_status = 'P' AND count_as_on_time = 'N' AND last_payment_date > hire_created THEN 'Paid - Late'
         WHEN payment_status = 'R' THEN 'Refunded'
         WHEN payment_status = 'U' THEN 'Unpaid'
         WHEN payment_status = 'PP' THEN 'Partial Payment'
         ELSE payment_status END AS adjusted_status
  FROM pay),
tx AS (SELECT DISTINCT transaction_id, submission_id, revmod FROM ledger_entry WHERE submission_id IS NOT NULL),
rm AS (SELECT submission_id, sum(revmod) AS total FROM tx GROUP BY submission_id)
SELECT st.hire_id, st.payment_status, st.count_as_on_time, st.last_payment_date, st.on_time_date, st.due_date,
       st.unadjusted_status, st.adjusted_status,
       CASE WHEN rm.total > 0 THEN 'TRUE' ELSE '' END AS revmod_flag
FROM st JOIN hire hr ON hr.hire_id = st.hire_id
LEFT JOIN rm ON rm.submission_id = hr.submission_id
