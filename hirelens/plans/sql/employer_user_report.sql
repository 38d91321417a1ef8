-- The employer user dataset: profile, company posting span, posting measures and engagement.
WITH s AS (SELECT DISTINCT submission_id, job_posting_id, recruiter_person_id, submission_status FROM submission),
sub_facts AS (
  SELECT s.job_posting_id,
         count(DISTINCT pr.company_id) AS engaged,
         count(*) FILTER (WHERE s.submission_status IN ('Not Uploaded to ATS', 'ATS Rejection Appeal', 'Unopened', 'Undecided',
              'Awaiting Feedback', 'Agency Phone Interview', 'Sent to Employer', 'Phone Interview',
              'In-Person Interview', 'Final Consideration', 'Offer Extended')) AS active,
         count(*) FILTER (WHERE s.submission_status IN ('Agency Phone Interview', 'Sent to Employer', 'Phone Interview',
              'In-Person Interview', 'Final Consideration', 'Offer Extended')) AS interviews
  FROM s LEFT JOIN person pr ON pr.person_id = s.recruiter_person_id
  GROUP BY s.job_posting_id),
hire_facts AS (
  SELECT s.job_posting_id, count(*) AS hires FROM hire h JOIN s ON s.submission_id = h.submission_id
  GROUP BY s.job_posting_id),
pending AS (
  SELECT s.job_posting_id, count(*) AS pending_requests,
         count(*) FILTER (WHERE hm.hire_date < CAST(current_date AS TIMESTAMP)) AS overdue
  FROM hire_message hm JOIN s ON s.submission_id = hm.submission_id
  WHERE NOT EXISTS (SELECT 1 FROM message r WHERE r.parent_message_id = hm.message_id
                    AND r.hire_response_type_code IS NOT NULL)
  GROUP BY s.job_posting_id),
p AS (
  SELECT jp.*, coalesce(jp.posting_effective_date, jp.creation_date) AS posted_at,
         CASE WHEN jp.flat_fee_flag = 'Y' THEN jp.bounty END AS fee,
         coalesce(sf.engaged, 0) AS engaged, coalesce(sf.active, 0) AS active,
         coalesce(sf.interviews, 0) AS interviews, coalesce(hf.hires, 0) AS hires,
         coalesce(pe.pending_requests, 0) AS pending_requests, coalesce(pe.overdue, 0) AS overdue,
         d.initial_marketplace_date IS NOT NULL AS marketplace,
         EXISTS (SELECT 1 FROM unnest(d.intake_sessions) AS x(s) WHERE upper(trim(s.status)) = 'OCCURRED') AS intake
  FROM job_posting jp
  LEFT JOIN sub_facts sf ON sf.job_posting_id = jp.job_posting_id
  LEFT JOIN hire_facts hf ON hf.job_posting_id = jp.job_posting_id
  LEFT JOIN pending pe ON pe.job_posting_id = jp.job_posting_id
  LEFT JOIN posting_detail d ON d.job_posting_id = jp.job_posting_id),
k AS (SELECT hiring_manager_person_id,
       min(posted_at) AS first_post_at,
       max(posted_at) AS last_post_at,
       CAST(count(*) AS BIGINT) AS postings,
       CAST(sum(fee) AS DECIMAL(28,2)) AS flat_fees,
       CAST(sum(hires) AS BIGINT) AS hires,
       CAST(sum(overdue) AS BIGINT) AS overdue_pending_awards,
       CAST(count(*) FILTER (WHERE posting_status_code = 'O') AS BIGINT) AS open_postings,
       CAST(sum(fee) FILTER (WHERE posting_status_code = 'O') AS DECIMAL(28,2)) AS open_flat_fees,
       CAST(count(*) FILTER (WHERE posting_status_code = 'O' AND engaged < 1) AS BIGINT) AS open_without_engagement,
       CAST(count(*) FILTER (WHERE posting_status_code = 'O' AND active < 1) AS BIGINT) AS open_without_active_submission,
       CAST(count(*) FILTER (WHERE posting_status_code = 'O' AND marketplace) AS BIGINT) AS open_on_marketplace,
       CAST(count(*) FILTER (WHERE intake) AS BIGINT) AS intake_postings,
       CAST(count(*) FILTER (WHERE engaged >= 2) AS BIGINT) AS competition_postings,
       CAST(count(*) FILTER (WHERE posting_status_code = 'AH') AS BIGINT) AS ats_hold_postings,
       CAST(count(*) FILTER (WHERE interviews > 0) AS BIGINT) AS postings_with_active_interview,
       CAST(count(*) FILTER (WHERE pending_requests > 0) AS BIGINT) AS postings_with_pending_request,
       CAST(count(*) FILTER (WHERE year(creation_date) = year(current_date) AND quarter(creation_date) = 1) AS BIGINT) AS q1_posts,
       CAST(count(*) FILTER (WHERE year(creation_date) = year(current_date) AND quarter(creation_date) = 2) AS BIGINT) AS q2_posts,
       CAST(count(*) FILTER (WHERE year(creation_date) = year(current_date) AND quarter(creation_date) = 3) AS BIGINT) AS q3_posts,
       CAST(count(*) FILTER (WHERE year(creation_date) = year(current_date) AND quarter(creation_date) = 4) AS BIGINT) AS q4_posts,
       CAST(count(*) FILTER (WHERE year(creation_date) = year(current_date)) AS BIGINT) AS year_posts
FROM p
GROUP BY hiring_manager_person_id),
metrics AS (SELECT k.hiring_manager_person_id,
       coalesce(CAST(k.intake_postings AS DOUBLE) * CAST(100 AS DOUBLE) / nullif(CAST(k.postings AS DOUBLE), 0), 0.0) AS intake_pct,
       coalesce(CAST(k.competition_postings AS DOUBLE) * CAST(100 AS DOUBLE) / nullif(CAST(k.postings AS DOUBLE), 0), 0.0) AS competition_pct,
       CAST(current_date - CAST(u.last_login AS DATE) AS INTEGER) + 30 AS days_till_drop,
       CASE u.workflow_handler_name WHEN 'WorkableHiringManager' THEN 'WORKABLE'
                                    WHEN 'ConnectHiringManager' THEN 'Connect Direct'
                                    WHEN 'GreenhouseHiringManager' THEN 'Greenhouse'
                                    ELSE 'STANDARD' END AS user_source
FROM k LEFT JOIN person u ON u.person_id = k.hiring_manager_person_id),
prof AS (SELECT p.person_id AS employer_user_id, p.company_id, c.name AS company_name,
       coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS full_name,
       lower(trim(p.email_address)) AS email, p.person_status_code,
       coalesce(p.person_status_code = 'A', false) AS is_active,
       coalesce(p.internal_user_flag = 'Y', false) AS is_internal,
       coalesce(p.terminated_flag = 'Y', false) AS is_terminated,
       c.workflow_handler_name AS company_handler, c.payment_term,
       p.initial_activation_date, p.last_login,
       CAST(current_date - CAST(p.last_login AS DATE) AS INTEGER) AS days_since_login,
       p.hiring_manager_referral_code, p.workflow_handler_name AS user_handler
FROM person p JOIN company c ON c.company_id = p.company_id AND c.company_type_code = 'E'),
span AS (SELECT c.company_id, c.name AS employer_name, c.workflow_handler_name AS customer_type,
       c.creation_date AS employer_created,
       (SELECT min(coalesce(p.posting_effective_date, p.creation_date)) FROM job_posting p
         WHERE p.company_id = c.company_id AND p.posting_status_code NOT IN ('DR', 'DD', 'TD')) AS first_post_at,
       (SELECT max(coalesce(p.posting_effective_date, p.creation_date)) FROM job_posting p
         WHERE p.company_id = c.company_id AND p.posting_status_code NOT IN ('DR', 'DD', 'TD')) AS last_post_at
FROM company c
WHERE c.company_type_code = 'E')
SELECT prof.*,
       span.first_post_at AS company_first_post_at, span.last_post_at AS company_last_post_at,
       k.first_post_at, k.last_post_at, k.postings, k.flat_fees, k.hires, k.overdue_pending_awards,
       k.open_postings, k.open_flat_fees, k.open_without_engagement, k.open_without_active_submission,
       k.open_on_marketplace, k.intake_postings, k.competition_postings, k.ats_hold_postings,
       k.postings_with_active_interview, k.postings_with_pending_request,
       k.q1_posts, k.q2_posts, k.q3_posts, k.q4_posts, k.year_posts,
       metrics.intake_pct, metrics.competition_pct, metrics.days_till_drop, metrics.user_source
FROM prof
LEFT JOIN span ON span.company_id = prof.company_id
LEFT JOIN k ON k.hiring_manager_person_id = prof.employer_user_id
LEFT JOIN metrics ON metrics.hiring_manager_person_id = prof.employer_user_id
