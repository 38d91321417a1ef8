-- Per posting: submission time span and distinct submissions by current status.
WITH s AS (SELECT DISTINCT * FROM submission)
SELECT job_posting_id,
       min(creation_date) AS submissions_first_date,
       max(creation_date) AS submissions_last_date,
       count(DISTINCT submission_id) AS submissions_total,
       nullif(count(DISTINCT CASE WHEN submission_status = 'Unopened' THEN submission_id END), 0) AS submissions_unopened,
       nullif(count(DISTINCT CASE WHEN submission_status IS NOT NULL AND submission_status NOT IN ('Unopened', 'Withdrawn') THEN submission_id END), 0) AS submissions_opened,
       nullif(count(DISTINCT CASE WHEN submission_status IN ('Rejected', 'Rejected by ATS') THEN submission_id END), 0) AS submissions_rejected,
       nullif(count(DISTINCT CASE WHEN submission_status IN ('Not Uploaded to ATS', 'ATS Rejection Appeal', 'Unopened', 'Undecided', 'Awaiting Feedback', 'Agency Phone Interview', 'Sent to Employer', 'Phone Interview', 'In-Person Interview', 'Final Consideration', 'Offer Extended') THEN submission_id END), 0) AS submissions_active,
       nullif(count(DISTINCT CASE WHEN submission_status IN ('Agency Phone Interview', 'Sent to Employer', 'Phone Interview', 'In-Person Interview', 'Final Consideration', 'Offer Extended') THEN submission_id END), 0) AS active_interviews
FROM s
GROUP BY job_posting_id
