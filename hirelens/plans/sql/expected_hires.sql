-- Open submissions per employer company and the hires to expect from them.
WITH s AS (SELECT DISTINCT submission_id, job_posting_id, submission_status FROM submission),
ended AS (SELECT submission_id, submission_status IN ('Hired', 'Hired And Paid', 'Hired Not Rejected', 'Award Bounty', 'Pending Placement') AS hired
          FROM s WHERE submission_status IN ('Hired', 'Hired And Paid', 'Hired Not Rejected', 'Award Bounty', 'Pending Placement',
                                             'Rejected by ATS', 'Rejected', 'Withdrawn', 'Closed - No Hire')),
chances AS (SELECT h.status, avg(CASE WHEN e.hired THEN 1.0 ELSE 0.0 END) AS chance
            FROM (SELECT DISTINCT submission_id, status FROM submission_status_history) h
            JOIN ended e ON e.submission_id = h.submission_id GROUP BY h.status)
SELECT p.company_id, count(*) AS open_submissions, coalesce(sum(c.chance), 0.0) AS expected_hires,
       count(*) FILTER (WHERE c.chance IS NULL) AS unrated
FROM s JOIN job_posting p ON p.job_posting_id = s.job_posting_id AND p.posting_status_code = 'O'
LEFT JOIN chances c ON c.status = s.submission_status
WHERE s.submission_status IN ('Not Uploaded to ATS', 'ATS Rejection Appeal', 'Unopened', 'Undecided', 'Awaiting Feedback', 'Agency Phone Interview',
                              'Sent to Employer', 'Phone Interview', 'In-Person Interview', 'Final Consideration', 'Offer Extended')
GROUP BY p.company_id
