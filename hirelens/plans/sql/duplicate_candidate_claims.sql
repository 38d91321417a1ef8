-- Candidates submitted to one posting by several agencies, with the first submission.
WITH s AS (SELECT DISTINCT s.submission_id, s.job_posting_id, s.candidate_id, s.creation_date, p.company_id AS agency_id
           FROM submission s JOIN person p ON p.person_id = s.recruiter_person_id),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY job_posting_id, candidate_id ORDER BY creation_date, submission_id) AS n FROM s)
SELECT job_posting_id, candidate_id, count(DISTINCT agency_id) AS agencies, count(*) AS submissions,
       max(submission_id) FILTER (WHERE n = 1) AS first_submission_id, max(agency_id) FILTER (WHERE n = 1) AS first_agency_id,
       max(creation_date) FILTER (WHERE n = 1) AS first_date
FROM ranked
GROUP BY job_posting_id, candidate_id
HAVING count(DISTINCT agency_id) > 1
