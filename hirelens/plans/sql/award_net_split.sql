-- Platform, employer and recruiter nets per award row, contract, placement type and reply:
-- posted when the reply accepted the award, else estimated from fee, retainer and commission.
WITH s AS (SELECT DISTINCT * FROM submission),
r AS (SELECT source_currency_code AS src, effective_date, max(value) AS value
      FROM conversion_rate WHERE target_currency_code = 'USD' GROUP BY ALL),
a AS (
  SELECT hm.hire_message_id, hm.message_id, hm.hire_date, hm.salary, hm.salary_percent_award,
         hm.currency_code, m.creation_date AS request_date,
         s.submission_id, s.creation_date AS sub_created,
         p.job_posting_id, p.company_id AS pc, p.hiring_manager_person_id AS pm,
         p.workflow_handler_name AS handler, p.retained_flag, p.flat_fee_flag, p.bounty,
         coalesce(p.posting_effective_date, p.creation_date) AS posted_at,
         pr.person_id AS rp, pr.company_id AS rc, pr.initial_activation_date AS act
  FROM hire_message hm
  JOIN message m ON m.message_id = hm.message_id
  JOIN s ON s.submission_id = hm.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id
  JOIN person pr ON pr.person_id = s.recruiter_person_id
  WHERE p.workflow_handler_name IS NOT NULL
    AND p.workflow_handler_name NOT IN ('ContractPosting', 'AtsManualContractPosting')),
probe AS (
  SELECT a.*, CASE WHEN a.hire_date > CAST(current_date AS TIMESTAMP) THEN a.posted_at
                   ELSE greatest(date_trunc('month', a.request_date), a.hire_date) END AS probe_time
  FROM a),
fx AS (
  SELECT probe.*, CAST(CASE WHEN probe.currency_code = 'USD' THEN 1 ELSE r.value END AS DECIMAL(12,6)) AS rate
  FROM probe ASOF LEFT JOIN r ON r.src = upper(trim(probe.currency_code)) AND probe.probe_time >= r.effective_date),
mc AS (
  SELECT DISTINCT fx.*, c.contract_id, c.start_date AS cstart, c.commission_override
  FROM fx LEFT JOIN contract c
    ON ((c.source_party_id IN (fx.pc, fx.pm) AND c.target_party_id IN (fx.rp, fx.rc))
        OR (c.target_party_id IN (fx.pc, fx.pm) AND c.source_party_id IN (fx.rp, fx.rc)))
   AND c.start_date <= fx.sub_created AND fx.sub_created <= c.end_date),
t AS (SELECT submission_id, transaction_type_id, max(transaction_id) AS transaction_id
      FROM ledger_entry
      WHERE submission_id IS NOT NULL AND transaction_type_id IN (6, 24, 25, 26, 27, 29, 36, 40)
      GROUP BY submission_id, transaction_type_id),
l AS (SELECT DISTINCT * FROM ledger_entry),
ret AS (SELECT DISTINCT * FROM ledger_entry WHERE transaction_type_id = 35),
rows AS (
  SELECT mc.*, t.transaction_id, t.transaction_type_id,
         rp.message_id AS reply_message_id, rp.hire_response_type_code AS response_code,
         coalesce(co.retained_gross_up_flag = 'Y', false) AS gross_up,
         CAST(mc.sub_created AS DATE) - CAST(mc.act AS DATE) AS d,
         CAST(CASE WHEN mc.flat_fee_flag = 'Y' THEN mc.bounty
                   ELSE CAST(mc.salary AS DECIMAL(20,2)) * mc.salary_percent_award * 0.01 END AS DECIMAL(18,2)) AS fee,
         CAST(CASE WHEN mc.flat_fee_flag = 'Y' THEN mc.bounty
                   ELSE CAST(mc.salary AS DECIMAL(20,2)) * mc.salary_percent_award * 0.01 END AS DECIMAL(24,6)) AS fee_amount,
         CAST(CASE WHEN mc.contract_id IS NOT NULL AND mc.commission_override IS NOT NULL AND mc.cstart < mc.sub_created
                   THEN mc.commission_override
                   WHEN mc.retained_flag = 'Y' THEN 0.2500 ELSE 0.2000 END AS DECIMAL(5,4)) AS commission
  FROM mc
  LEFT JOIN t ON t.submission_id = mc.submission_id
  LEFT JOIN message rp ON rp.parent_message_id = mc.message_id
  LEFT JOIN company co ON co.company_id = mc.pc),
calc AS (
  SELECT rows.*,
    CASE WHEN transaction_type_id = 6 AND d < 15 AND act < TIMESTAMP '2008-02-01'
              AND sub_created > TIMESTAMP '2007-02-01' THEN '100% Quick Draw'
         WHEN transaction_type_id = 6 AND d < 15 AND act > TIMESTAMP '2008-02-01'
              AND act < TIMESTAMP '2010-07-24' THEN '97% Quick Draw'
         WHEN transaction_type_id = 6 AND contract_id IS NOT NULL AND d > 14 AND cstart < sub_created THEN 'Special Contract'
         WHEN transaction_type_id = 24 THEN '97% Quick Draw'
         WHEN transaction_type_id = 25 THEN 'Special Contract'
         WHEN transaction_type_id = 26 THEN 'Employer Gets Discount'
         WHEN transaction_type_id = 27 THEN 'Multi-fill Deal'
         WHEN transaction_type_id = 29 THEN 'Payout Override'
         WHEN transaction_type_id = 36 THEN 'Retained'
         WHEN transaction_type_id IS NULL THEN 'Not Processed Yet'
         WHEN transaction_type_id = 40 THEN 'Split'
         WHEN transaction_type_id = 6 THEN 'Standard Terms'
         ELSE 'Unknown' END AS placement_type,
    CASE WHEN retained_flag IS DISTINCT FROM 'Y' THEN 0
         WHEN gross_up THEN (SELECT sum(amount) FROM ret WHERE ret.job_posting_id = rows.job_posting_id AND ret.account_company_id = rows.rc)
         ELSE (SELECT sum(amount) FROM ret WHERE ret.job_posting_id = rows.job_posting_id AND ret.account_company_id = rows.pc
                                             AND ret.chart_lookup_id <> 4200) END AS ret_company,
    CASE WHEN retained_flag IS DISTINCT FROM 'Y' THEN 0
         WHEN gross_up THEN (SELECT sum(amount) FROM ret WHERE ret.job_posting_id = rows.job_posting_id AND ret.account_company_id = rows.rc)
         ELSE (SELECT sum(amount) FROM ret WHERE ret.job_posting_id = rows.job_posting_id AND ret.account_company_id = rows.pc
                                             AND ret.chart_lookup_id IN (1100, 2200, 2300)) END AS ret_recruiter,
    CASE WHEN response_code = 'A' THEN
      (SELECT sum(CASE WHEN l.account_type_code = 'C' THEN l.amount ELSE -l.amount END) FROM l
        JOIN company c ON c.company_id = l.account_company_id AND c.company_type_code = 'E'
        WHERE l.transaction_id = rows.transaction_id AND l.chart_lookup_id = 4200) END AS posted_platform,
    CASE WHEN response_code = 'A' THEN
      (SELECT sum(CASE WHEN l.account_type_code = 'D' THEN l.amount ELSE -l.amount END) FROM l
        JOIN company c ON c.company_id = l.account_company_id AND c.company_type_code = 'E'
        WHERE l.transaction_id = rows.transaction_id AND l.chart_lookup_id <> 4200) END AS posted_employer,
    CASE WHEN response_code = 'A' THEN
      (SELECT sum(CASE WHEN l.account_type_code = 'C' THEN l.amount ELSE -l.amount END) FROM l
        JOIN company c ON c.company_id = l.account_company_id AND c.company_type_code = 'R'
        WHERE l.transaction_id = rows.transaction_id) END AS posted_recruiter,
    CAST(CASE WHEN handler = 'SplitPosting' THEN 0.1000 ELSE commission END AS DECIMAL(5,4)) AS f_platform,
    CAST(CASE WHEN handler = 'SplitPosting' THEN 1.0500
              WHEN retained_flag = 'Y' AND gross_up THEN 1 + commission ELSE 1 END AS DECIMAL(5,4)) AS f_employer,
    CAST(CASE WHEN handler = 'SplitPosting' THEN 0.9500
              WHEN retained_flag = 'Y' AND gross_up THEN 1 ELSE 1 - commission END AS DECIMAL(5,4)) AS f_recruiter
  FROM rows)
SELECT hire_message_id, contract_id, transaction_id, reply_message_id,
       coalesce(response_code, 'Pending') AS award_response, placement_type, commission,
       CAST(coalesce(posted_platform, CAST(fee_amount - ret_company AS DECIMAL(26,6)) * f_platform) AS DECIMAL(20,2)) AS platform_net,
       CAST(round(coalesce(posted_platform, CAST(fee - coalesce(ret_company, 0) AS DECIMAL(20,2)) * f_platform * rate), 2) AS DECIMAL(20,2)) AS platform_net_usd,
       CAST(coalesce(posted_employer, CAST(fee_amount - ret_company AS DECIMAL(26,6)) * f_employer) AS DECIMAL(20,2)) AS employer_net,
       CAST(round(coalesce(posted_employer, CAST(fee - coalesce(ret_company, 0) AS DECIMAL(20,2)) * f_employer * rate), 2) AS DECIMAL(20,2)) AS employer_net_usd,
       CAST(coalesce(posted_recruiter, CAST(fee_amount - ret_recruiter AS DECIMAL(26,6)) * f_recruiter) AS DECIMAL(20,2)) AS recruiter_net,
       CAST(round(coalesce(posted_recruiter, CAST(fee - coalesce(ret_recruiter, 0) AS DECIMAL(20,2)) * f_recruiter * rate), 2) AS DECIMAL(20,2)) AS recruiter_net_usd
FROM calc
