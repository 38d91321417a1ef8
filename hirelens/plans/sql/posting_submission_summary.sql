-- The hiring funnel per posting: status counts, interview counts, furthest stages and interview rate.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (SELECT DISTINCT * FROM submission_status_history),
stages(status, stage) AS (VALUES ('Not Uploaded to ATS', 1), ('Unopened', 4), ('Undecided', 5),
  ('Awaiting Feedback', 6), ('Agency Phone Interview', 7), ('Sent to Employer', 8), ('Phone Interview', 9),
  ('In-Person Interview', 10), ('Final Consideration', 11), ('Offer Extended', 12)),
counts AS (
  SELECT job_posting_id,
         min(creation_date) AS first_date, max(creation_date) AS last_date,
         count(DISTINCT submission_id) AS total,
         nullif(count(DISTINCT CASE WHEN submission_status = 'Unopened' THEN submission_id END), 0) AS unopened,
         nullif(count(DISTINCT CASE WHEN submission_status IS NOT NULL AND submission_status NOT IN ('Unopened', 'Withdrawn') THEN submission_id END), 0) AS opened,
         nullif(count(DISTINCT CASE WHEN submission_status IN ('Rejected', 'Rejected by ATS') THEN submission_id END), 0) AS rejected,
         nullif(count(DISTINCT CASE WHEN submission_status IN ('Not Uploaded to ATS', 'ATS Rejection Appeal', 'Unopened', 'Undecided', 'Awaiting Feedback', 'Agency Phone Interview', 'Sent to Employer', 'Phone Interview', 'In-Person Interview', 'Final Consideration', 'Offer Extended') THEN submission_id END), 0) AS active,
         nullif(count(DISTINCT CASE WHEN submission_status IN ('Agency Phone Interview', 'Sent to Employer', 'Phone Interview', 'In-Person Interview', 'Final Consideration', 'Offer Extended') THEN submission_id END), 0) AS active_interviews
  FROM s GROUP BY job_posting_id),
kinds AS (
  SELECT s.job_posting_id, s.submission_id, s.creation_date AS sub_created,
         CASE WHEN h.status IN ('Agency Phone Interview', 'Sent to Employer', 'Phone Interview') THEN 'Phone'
              WHEN h.status IN ('In-Person Interview', 'Final Consideration', 'Offer Extended', 'Hired', 'Hired And Paid', 'Hired Not Rejected', 'Award Bounty', 'Pending Placement') THEN 'In-Person'
         END AS kind
  FROM s JOIN h ON h.submission_id = s.submission_id),
interviews AS (
  SELECT job_posting_id,
         count(DISTINCT submission_id) AS total_interviews,
         sum(CASE WHEN kind = 'Phone' THEN 1 ELSE 0 END) AS phone_interviews,
         sum(CASE WHEN kind = 'In-Person' THEN 1 ELSE 0 END) AS in_person_interviews,
         min(sub_created) AS earliest_interview_date
  FROM kinds WHERE kind IS NOT NULL GROUP BY job_posting_id),
ever AS (
  SELECT job_posting_id, status, creation_date,
         row_number() OVER (PARTITION BY job_posting_id ORDER BY stage DESC, creation_date DESC NULLS LAST) AS rn
  FROM (SELECT s.job_posting_id, h.status, h.creation_date, st.stage
        FROM h JOIN s ON s.submission_id = h.submission_id JOIN stages st ON st.status = h.status) x),
now AS (
  SELECT job_posting_id, status, creation_date,
         row_number() OVER (PARTITION BY job_posting_id ORDER BY stage DESC, creation_date DESC NULLS LAST) AS rn
  FROM (SELECT s.job_posting_id, h.status, h.creation_date, st.stage
        FROM h JOIN s ON s.submission_id = h.submission_id AND h.status = s.submission_status
        JOIN stages st ON st.status = h.status
        WHERE s.submission_status IN ('Not Uploaded to ATS', 'ATS Rejection Appeal', 'Unopened', 'Undecided',
              'Awaiting Feedback', 'Agency Phone Interview', 'Sent to Employer', 'Phone Interview',
              'In-Person Interview', 'Final Consideration', 'Offer Extended')) y)
SELECT c.job_posting_id,
       c.first_date AS submissions_first_date,
       c.last_date AS submissions_last_date,
       CAST(c.total AS BIGINT) AS submissions_total,
       CAST(c.unopened AS BIGINT) AS submissions_unopened,
       CAST(CASE WHEN i.job_posting_id IS NOT NULL THEN c.active_interviews END AS BIGINT) AS active_interviews,
       CAST(i.total_interviews AS BIGINT) AS total_interviews,
       CAST(c.active AS BIGINT) AS submissions_active,
       n.status AS current_furthest_status,
       n.creation_date AS current_furthest_status_date,
       e.status AS furthest_status,
       e.creation_date AS furthest_status_date,
       i.earliest_interview_date,
       CAST(i.phone_interviews AS BIGINT) AS phone_interviews,
       CAST(i.in_person_interviews AS BIGINT) AS in_person_interviews,
       CASE WHEN i.total_interviews IS NULL THEN 0.0
            ELSE floor((200 * i.total_interviews + c.total) / (2 * c.total)) / 100 END AS interview_rate,
       CAST(c.opened AS BIGINT) AS submissions_opened,
       CAST(c.rejected AS BIGINT) AS submissions_rejected
FROM counts c
LEFT JOIN interviews i ON i.job_posting_id = c.job_posting_id
LEFT JOIN ever e ON e.job_posting_id = c.job_posting_id AND e.rn = 1
LEFT JOIN now n ON n.job_posting_id = c.job_posting_id AND n.rn = 1
