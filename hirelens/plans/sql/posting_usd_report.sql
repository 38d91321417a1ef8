-- Postings and their hires, with flat fee and salary range in US dollars at the posting date.
WITH r AS (SELECT source_currency_code AS src, effective_date, max(value) AS value
           FROM conversion_rate WHERE target_currency_code = 'USD' GROUP BY ALL),
s AS (SELECT DISTINCT * FROM submission),
p AS (SELECT jp.*, coalesce(jp.posting_effective_date, jp.creation_date) AS t FROM job_posting jp),
pr AS (SELECT p.*, CAST(CASE WHEN p.currency_code = 'USD' THEN 1 ELSE r.value END AS DECIMAL(12,6)) AS rate
       FROM p ASOF LEFT JOIN r ON r.src = upper(trim(p.currency_code)) AND p.t >= r.effective_date)
SELECT pr.creation_date, pr.posting_effective_date, c.name AS company_name, pr.job_posting_id, h.hire_id,
       pr.bounty,
       CAST(round(CAST(pr.bounty AS DECIMAL(38,2)) * pr.rate, 2) AS DECIMAL(18,2)) AS bounty_usd,
       h.award AS fee_amount,
       CASE WHEN pr.contract_job_posting_id IS NULL
            THEN CAST(round(CAST(pr.salary_maximum_range AS DECIMAL(38,2)) * pr.rate, 2) AS DECIMAL(18,2)) END AS salary_maximum_usd,
       pr.salary_maximum_range,
       CASE WHEN pr.contract_job_posting_id IS NULL
            THEN CAST(round(CAST(pr.salary_minimum_range AS DECIMAL(38,2)) * pr.rate, 2) AS DECIMAL(18,2)) END AS salary_minimum_usd,
       pr.salary_minimum_range
FROM pr
LEFT JOIN company c ON c.company_id = pr.company_id
LEFT JOIN (SELECT h.hire_id, h.award, s.job_posting_id FROM hire h JOIN s ON s.submission_id = h.submission_id) h
       ON h.job_posting_id = pr.job_posting_id
