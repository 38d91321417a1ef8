-- Unpaid hire fees per employer company and currency, by days overdue.
WITH owed AS (
  SELECT m.company_id, upper(trim(h.currency_code)) AS currency_code, coalesce(h.award, 0) AS award,
         current_date - CAST(h.hire_date + to_days(CASE WHEN c.payment_term < 60 THEN 60 ELSE c.payment_term END) AS DATE) AS days
  FROM hire h
  JOIN (SELECT DISTINCT submission_id, job_posting_id FROM submission) s ON s.submission_id = h.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id
  JOIN person m ON m.person_id = p.hiring_manager_person_id
  JOIN company c ON c.company_id = m.company_id
  WHERE h.hire_id IN (SELECT hire_id FROM payment WHERE payment_status = 'U')
    AND h.hire_id NOT IN (SELECT hire_id FROM payment WHERE payment_status IN ('P', 'PP', 'R')))
SELECT company_id, currency_code, count(*) AS unpaid_hires, sum(award) AS unpaid_amount,
       coalesce(sum(award) FILTER (WHERE days <= 0), 0) AS not_due,
       coalesce(sum(award) FILTER (WHERE days BETWEEN 1 AND 30), 0) AS late_1_30,
       coalesce(sum(award) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS late_31_60,
       coalesce(sum(award) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS late_61_90,
       coalesce(sum(award) FILTER (WHERE days > 90), 0) AS late_over_90,
       coalesce(sum(award) FILTER (WHERE days IS NULL), 0) AS no_due_date
FROM owed
GROUP BY company_id, currency_code
