-- Each hire's USD award in current and prior fiscal and calendar year buckets around the run date.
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
y AS (
  SELECT fx.hire_id, fx.hire_date,
         CAST(round(CAST(fx.award AS DECIMAL(38,2)) * fx.rate, 2) AS DECIMAL(18,2)) AS award_usd,
         year(fx.hire_date) - CASE WHEN month(fx.hire_date) < 4 THEN 1 ELSE 0 END AS fy_apr,
         year(fx.hire_date) - CASE WHEN month(fx.hire_date) < 6 THEN 1 ELSE 0 END AS fy_jun,
         year(current_date) AS yy, month(current_date) AS mm
  FROM fx),
z AS (
  SELECT y.*,
         CASE WHEN mm <= 2 THEN fy_apr - 1 ELSE fy_apr END AS cur_apr,
         CASE WHEN mm <= 5 THEN fy_jun - 1 ELSE fy_jun END AS cur_jun,
         CASE WHEN mm <= 2 THEN yy - 3 ELSE yy - 2 END AS cutoff
  FROM y)
SELECT hire_id,
  CASE WHEN fy_apr > cutoff AND (mm > 2 OR fy_apr < yy) THEN 'YES' ELSE 'NO' END AS in_range_apr,
  CASE WHEN fy_jun > cutoff AND (mm > 5 OR fy_jun < yy) THEN 'YES' ELSE 'NO' END AS in_range_jun,
  award_usd,
  CAST(CASE WHEN year(hire_date) = cur_apr THEN award_usd ELSE 0 END AS DECIMAL(18,2)) AS award_current_fy_apr,
  CAST(CASE WHEN year(hire_date) = cur_apr - 1 THEN award_usd ELSE 0 END AS DECIMAL(18,2)) AS award_prior_fy_apr,
  CAST(CASE WHEN year(hire_date) = cur_jun THEN award_usd ELSE 0 END AS DECIMAL(18,2)) AS award_current_fy_jun,
  CAST(CASE WHEN year(hire_date) = cur_jun - 1 THEN award_usd ELSE 0 END AS DECIMAL(18,2)) AS award_prior_fy_jun,
  CAST(CASE WHEN year(hire_date) = yy THEN award_usd ELSE 0 END AS DECIMAL(18,2)) AS award_current_year,
  CAST(CASE WHEN year(hire_date) = yy - 1 THEN award_usd ELSE 0 END AS DECIMAL(18,2)) AS award_prior_year
FROM z
