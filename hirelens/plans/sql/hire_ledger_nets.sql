-- Nets of each hire's latest placement transaction, local and in US dollars.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (
  SELECT hr.*, s.job_posting_id, s.recruiter_person_id, s.creation_date AS sub_created,
         p.company_id AS pc, p.hiring_manager_person_id AS pm, p.creation_date AS posting_created,
         coalesce(p.posting_effective_date, p.creation_date) AS posted_at
  FROM hire hr
  JOIN s ON s.submission_id = hr.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id),
r AS (SELECT source_currency_code AS src, effective_date, max(value) AS value
      FROM conversion_rate WHERE target_currency_code = 'USD' GROUP BY ALL),
hp AS (
  SELECT h.*, CASE WHEN h.hire_date > CAST(current_date AS TIMESTAMP) THEN h.posted_at
                   ELSE greatest(date_trunc('month', h.creation_date), h.hire_date) END AS probe
  FROM h),
fx AS (
  SELECT hp.*, CAST(CASE WHEN hp.currency_code = 'USD' THEN 1 ELSE r.value END AS DECIMAL(12,6)) AS rate
  FROM hp ASOF LEFT JOIN r ON r.src = upper(trim(hp.currency_code)) AND hp.probe >= r.effective_date),
l AS (SELECT DISTINCT * FROM ledger_entry),
tx AS (SELECT DISTINCT transaction_id, submission_id FROM l
       WHERE submission_id IS NOT NULL AND transaction_type_id IN (6, 24, 25, 26, 27, 29, 36, 40)),
latest AS (SELECT submission_id, max(transaction_id) AS transaction_id FROM tx GROUP BY submission_id),
nets AS (
  SELECT fx.hire_id, latest.transaction_id, fx.rate,
    (SELECT sum(CASE WHEN l.account_type_code = 'D' THEN -l.amount ELSE l.amount END) FROM l
      WHERE l.transaction_id = latest.transaction_id AND l.account_chart_type_id = 10) AS platform_net,
    (SELECT sum(CASE WHEN l.account_type_code = 'D' THEN -l.amount ELSE l.amount END) FROM l
      JOIN company c ON c.company_id = l.account_company_id
      WHERE l.transaction_id = latest.transaction_id AND l.chart_display_flag = 'Y' AND c.company_type_code = 'R') AS recruiter_net,
    (SELECT sum(CASE WHEN l.account_type_code = 'D' THEN -l.amount ELSE l.amount END) FROM l
      JOIN company c ON c.company_id = l.account_company_id
      WHERE l.transaction_id = latest.transaction_id AND l.chart_display_flag = 'Y' AND c.company_type_code = 'E') AS employer_net
  FROM fx JOIN latest ON latest.submission_id = fx.submission_id)
SELECT hire_id, transaction_id,
       CAST(platform_net AS DECIMAL(28,2)) AS platform_net,
       CAST(recruiter_net AS DECIMAL(28,2)) AS recruiter_net,
       CAST(employer_net AS DECIMAL(28,2)) AS employer_net,
       CAST(round(CAST(platform_net AS DECIMAL(38,2)) * rate, 2) AS DECIMAL(18,2)) AS platform_net_usd,
       CAST(round(CAST(recruiter_net AS DECIMAL(38,2)) * rate, 2) AS DECIMAL(18,2)) AS recruiter_net_usd,
       CAST(round(CAST(employer_net AS DECIMAL(38,2)) * rate, 2) AS DECIMAL(18,2)) AS employer_net_usd
FROM nets
