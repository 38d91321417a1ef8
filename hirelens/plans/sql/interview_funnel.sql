-- Per posting: interviewed submissions, phone and in-person history rows, earliest interviewed submission.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (SELECT DISTINCT * FROM submission_status_history),
rows AS (
  SELECT s.job_posting_id, s.submission_id, s.creation_date AS sub_created,
         CASE WHEN h.status IN ('Agency Phone Interview', 'Sent to Employer', 'Phone Interview') THEN 'Phone'
              WHEN h.status IN ('In-Person Interview', 'Final Consideration', 'Offer Extended', 'Hired', 'Hired And Paid', 'Hired Not Rejected', 'Award Bounty', 'Pending Placement') THEN 'In-Person'
         END AS kind
  FROM s JOIN h ON h.submission_id = s.submission_id)
SELECT job_posting_id,
       CAST(count(DISTINCT submission_id) AS BIGINT) AS total_interviews,
       CAST(sum(CASE WHEN kind = 'Phone' THEN 1 ELSE 0 END) AS BIGINT) AS phone_interviews,
       CAST(sum(CASE WHEN kind = 'In-Person' THEN 1 ELSE 0 END) AS BIGINT) AS in_person_interviews,
       min(sub_created) AS earliest_interview_date
FROM rows
WHERE kind IS NOT NULL
GROUP BY job_posting_id
