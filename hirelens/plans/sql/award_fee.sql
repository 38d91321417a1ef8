-- Each award request's fee, fee type, display percentage and US-dollar value.
WITH r AS (SELECT source_currency_code AS src, effective_date, max(value) AS value
           FROM conversion_rate WHERE target_currency_code = 'USD' GROUP BY ALL),
s AS (SELECT DISTINCT * FROM submission),
base AS (
  SELECT hm.hire_message_id, hm.salary, hm.salary_percent_award, hm.currency_code, hm.hire_date,
         p.currency_code AS posting_currency, p.creation_date AS posting_created, p.bounty, p.flat_fee_flag,
         coalesce(p.posting_effective_date, p.creation_date) AS posted_at,
         CASE WHEN hm.hire_date > CAST(current_date AS TIMESTAMP)
              THEN coalesce(p.posting_effective_date, p.creation_date)
              ELSE greatest(date_trunc('month', m.creation_date), hm.hire_date) END AS probe_time
  FROM hire_message hm
  JOIN message m ON m.message_id = hm.message_id
  JOIN s ON s.submission_id = hm.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id),
fx AS (
  SELECT base.*, r.effective_date AS rate_date,
         CAST(CASE WHEN base.currency_code = 'USD' THEN 1 ELSE r.value END AS DECIMAL(12,6)) AS usd_rate
  FROM base ASOF LEFT JOIN r ON r.src = upper(trim(base.currency_code)) AND base.probe_time >= r.effective_date),
fee AS (
  SELECT fx.*,
         CAST(CASE WHEN flat_fee_flag = 'Y' THEN bounty
                   ELSE CAST(salary AS DECIMAL(20,2)) * salary_percent_award * 0.01 END AS DECIMAL(24,6)) AS fee_amount
  FROM fx)
SELECT hire_message_id,
       CASE WHEN flat_fee_flag = 'Y' THEN 'Fixed' ELSE 'Percentage' END AS fee_type,
       CASE WHEN flat_fee_flag = 'Y' THEN 'Fixed' ELSE CAST(salary_percent_award AS VARCHAR) END AS percent_display,
       fee_amount,
       CAST(round(CAST(fee_amount AS DECIMAL(38,6)) * usd_rate, 2) AS DECIMAL(18,2)) AS fee_usd
FROM fee
