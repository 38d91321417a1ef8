-- The nightly hire report: distinct paid, accepted and placed hires with payment statuses,
-- vendor terms, US-dollar amounts and the nets of the latest placement transaction.
WITH s AS (SELECT DISTINCT * FROM submission),
l AS (SELECT DISTINCT * FROM ledger_entry),
r AS (SELECT source_currency_code AS src, effective_date, max(value) AS value
      FROM conversion_rate WHERE target_currency_code = 'USD' GROUP BY ALL),
h AS (
  SELECT hr.*, s.job_posting_id, s.recruiter_person_id, s.creation_date AS sub_created,
         p.company_id AS posting_company_id, p.hiring_manager_person_id,
         coalesce(p.posting_effective_date, p.creation_date) AS posted_at,
         mp.company_id AS manager_company_id,
         rp.company_id AS rc, rp.initial_activation_date AS act
  FROM hire hr
  JOIN s ON s.submission_id = hr.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id
  LEFT JOIN person mp ON mp.person_id = p.hiring_manager_person_id
  LEFT JOIN person rp ON rp.person_id = s.recruiter_person_id
  WHERE EXISTS (SELECT 1 FROM hire_message hm JOIN message rep ON rep.parent_message_id = hm.message_id
                WHERE hm.submission_id = hr.submission_id AND rep.hire_response_type_code = 'A')),
latest AS (
  SELECT submission_id, max(transaction_id) AS transaction_id FROM l
  WHERE submission_id IS NOT NULL AND transaction_type_id IN (6, 24, 25, 26, 27, 29, 36, 40)
  GROUP BY submission_id),
latest_type AS (
  SELECT DISTINCT l.submission_id, l.transaction_type_id AS ttype
  FROM l JOIN latest ON latest.transaction_id = l.transaction_id),
pay AS (SELECT DISTINCT * FROM payment),
hp AS (
  SELECT h.*, co.payment_term AS term, pay.payment_status, pay.award_status, pay.count_as_on_time,
         pay.last_payment_date, latest.transaction_id,
         CASE WHEN h.hire_date > CAST(current_date AS TIMESTAMP) THEN h.posted_at
              ELSE greatest(date_trunc('month', h.creation_date), h.hire_date) END AS probe
  FROM h
  JOIN company co ON co.company_id = h.manager_company_id
  JOIN pay ON pay.hire_id = h.hire_id
  JOIN latest ON latest.submission_id = h.submission_id),
fx AS (
  SELECT hp.*, CAST(CASE WHEN hp.currency_code = 'USD' THEN 1 ELSE r.value END AS DECIMAL(12,6)) AS hire_usd_rate
  FROM hp ASOF LEFT JOIN r ON r.src = upper(trim(hp.currency_code)) AND hp.probe >= r.effective_date),
calc AS (
  SELECT fx.*,
    fx.hire_date + to_days(fx.term) AS on_time_date,
    CASE WHEN fx.term IS NOT NULL THEN fx.hire_date + to_days(greatest(fx.term, 60)) END AS due_date,
    CAST((SELECT sum(CASE WHEN l.account_type_code = 'D' THEN -l.amount ELSE l.amount END) FROM l
          WHERE l.transaction_id = fx.transaction_id AND l.account_chart_type_id = 10) AS DECIMAL(28,2)) AS platform_net,
    CAST((SELECT sum(CASE WHEN l.account_type_code = 'D' THEN -l.amount ELSE l.amount END) FROM l
          JOIN company c ON c.company_id = l.account_company_id
          WHERE l.transaction_id = fx.transaction_id AND l.chart_display_flag = 'Y' AND c.company_type_code = 'R') AS DECIMAL(28,2)) AS recruiter_net,
    CAST((SELECT sum(CASE WHEN l.account_type_code = 'D' THEN -l.amount ELSE l.amount END) FROM l
          JOIN company c ON c.company_id = l.account_company_id
          WHERE l.transaction_id = fx.transaction_id AND l.chart_display_flag = 'Y' AND c.company_type_code = 'E') AS DECIMAL(28,2)) AS employer_net,
    (SELECT sum(revmod) FROM (SELECT DISTINCT transaction_id, submission_id, revmod FROM ledger_entry) tx
      WHERE tx.submission_id = fx.submission_id) AS revmod_total
  FROM fx),
vendor AS (
  SELECT h.hire_id, c.contract_id
  FROM h LEFT JOIN contract c
    ON c.source_party_id = h.manager_company_id AND c.target_party_id IN (h.recruiter_person_id, h.rc)
   AND c.start_date <= h.hire_date AND h.hire_date <= c.end_date),
label AS (
  SELECT h.hire_id,
    CASE WHEN lt.ttype = 6 AND CAST(h.sub_created AS DATE) - CAST(h.act AS DATE) < 15
              AND h.act < TIMESTAMP '2008-02-01' AND h.sub_created > TIMESTAMP '2007-02-01' THEN '100% Quick Draw'
         WHEN lt.ttype = 6 AND CAST(h.sub_created AS DATE) - CAST(h.act AS DATE) < 15
              AND h.act > TIMESTAMP '2008-02-01' AND h.act < TIMESTAMP '2010-07-24' THEN '97% Quick Draw'
         WHEN lt.ttype = 6 AND CAST(h.sub_created AS DATE) - CAST(h.act AS DATE) > 14
              AND EXISTS (SELECT 1 FROM contract c WHERE c.source_party_id = h.manager_company_id
                          AND c.target_party_id IN (h.recruiter_person_id, h.rc)
                          AND c.start_date <= h.sub_created AND h.sub_created <= c.end_date
                          AND c.start_date < h.sub_created) THEN 'Special Contract'
         WHEN lt.ttype = 24 THEN '97% Quick Draw'
         WHEN lt.ttype = 25 THEN 'Special Contract'
         WHEN lt.ttype = 26 THEN 'Employer Gets Discount'
         WHEN lt.ttype = 27 THEN 'Multi-fill Deal'
         WHEN lt.ttype = 29 THEN 'Payout Override'
         WHEN lt.ttype = 36 THEN 'Retained'
         WHEN lt.ttype IS NULL THEN 'Not Processed Yet'
         WHEN lt.ttype = 40 THEN 'Split'
         WHEN lt.ttype = 6 THEN 'Standard Terms'
         ELSE 'Unknown' END AS placement_type
  FROM h LEFT JOIN latest_type lt ON lt.submission_id = h.submission_id)
SELECT DISTINCT
  calc.hire_id, calc.submission_id, calc.job_posting_id, calc.posting_company_id, calc.manager_company_id,
  calc.hiring_manager_person_id, calc.recruiter_person_id, calc.comp_owner_id, calc.hire_date,
  calc.currency_code, calc.salary, calc.salary_percent_award, calc.award, calc.purchase_order, calc.creation_date,
  calc.payment_status, calc.award_status, calc.count_as_on_time, calc.last_payment_date,
  calc.on_time_date, calc.due_date,
  CASE WHEN calc.payment_status = 'P' THEN
         CASE WHEN calc.count_as_on_time = 'Y' OR calc.hire_date IS NULL THEN 'Paid - On Time'
              WHEN calc.last_payment_date > calc.on_time_date THEN 'Paid - Late'
              ELSE 'Paid - On Time' END
       WHEN calc.payment_status = 'R' THEN 'Refunded'
       WHEN calc.payment_status = 'U' THEN 'Unpaid' END AS unadjusted_status,
  CASE WHEN calc.payment_status = 'P' AND calc.count_as_on_time = 'Y' THEN 'Paid - On Time'
       WHEN calc.payment_status = 'P' AND calc.count_as_on_time = 'N' AND calc.last_payment_date <= calc.creation_date THEN 'Paid - On Time'
       WHEN calc.payment_status = 'P' AND calc.count_as_on_time = 'N' AND calc.last_payment_date > calc.creation_date THEN 'Paid - Late'
       WHEN calc.payment_status = 'R' THEN 'Refunded'
       WHEN calc.payment_status = 'U' THEN 'Unpaid'
       WHEN calc.payment_status = 'PP' THEN 'Partial Payment'
       ELSE calc.payment_status END AS adjusted_status,
  vendor.contract_id,
  CASE WHEN vendor.contract_id IS NOT NULL THEN 'Preferred' ELSE 'Marketplace' END AS contract_terms,
  label.placement_type,
  CASE label.placement_type WHEN 'Special Contract' THEN 'Preferred'
                            WHEN 'Standard Terms' THEN 'Marketplace'
                            WHEN 'Multi-fill Deal' THEN 'Marketplace'
                            ELSE label.placement_type END AS vendor_type,
  calc.hire_usd_rate,
  CAST(round(CAST(calc.award AS DECIMAL(38,2)) * calc.hire_usd_rate, 2) AS DECIMAL(18,2)) AS award_usd,
  CAST(round(CAST(calc.salary AS DECIMAL(38,2)) * calc.hire_usd_rate, 2) AS DECIMAL(18,2)) AS salary_usd,
  calc.transaction_id, calc.platform_net, calc.recruiter_net, calc.employer_net,
  CAST(round(calc.platform_net * calc.hire_usd_rate, 2) AS DECIMAL(18,2)) AS platform_net_usd,
  CAST(round(calc.recruiter_net * calc.hire_usd_rate, 2) AS DECIMAL(18,2)) AS recruiter_net_usd,
  CAST(round(calc.employer_net * calc.hire_usd_rate, 2) AS DECIMAL(18,2)) AS employer_net_usd,
  CASE WHEN calc.revmod_total > 0 THEN 'TRUE' ELSE '' END AS revmod_flag
FROM calc
JOIN vendor ON vendor.hire_id = calc.hire_id
JOIN label ON label.hire_id = calc.hire_id
