-- Per employer company: postings with submissions, submissions, interviewed and hired submissions.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (SELECT DISTINCT * FROM submission_status_history),
interviewed AS (
  SELECT DISTINCT submission_id FROM h
  WHERE status IN ('Agency Phone Interview', 'Sent to Employer', 'Phone Interview', 'In-Person Interview',
                   'Final Consideration', 'Offer Extended', 'Hired', 'Hired And Paid', 'Hired Not Rejected',
                   'Award Bounty', 'Pending Placement'))
SELECT p.company_id,
       CAST(count(DISTINCT s.job_posting_id) AS BIGINT) AS postings_with_submissions,
       CAST(count(DISTINCT s.submission_id) AS BIGINT) AS submissions_total,
       CAST(count(DISTINCT i.submission_id) AS BIGINT) AS interviewed_submissions,
       CAST(count(DISTINCT CASE WHEN s.submission_status IN ('Hired', 'Hired And Paid', 'Hired Not Rejected', 'Award Bounty', 'Pending Placement') THEN s.submission_id END) AS BIGINT) AS hired_submissions
FROM s JOIN job_posting p ON p.job_posting_id = s.job_posting_id
LEFT JOIN interviewed i ON i.submission_id = s.submission_id
GROUP BY p.company_id
