-- Submissions in each active status at every month's end, from each one's latest change by then.
WITH h AS (
  SELECT DISTINCT h.submission_status_history_id AS id, h.submission_id, h.status, h.creation_date, p.company_id
  FROM submission_status_history h
  JOIN submission s ON s.submission_id = h.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id
  WHERE h.status IS NOT NULL),
spans AS (SELECT h.*, lead(creation_date) OVER (PARTITION BY submission_id ORDER BY creation_date, id) AS ended FROM h),
months AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(creation_date)) FROM h),
                                              (SELECT date_trunc('month', max(creation_date)) FROM h), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT company_id, month, status, count(*) AS submissions
FROM spans JOIN months ON creation_date < month + INTERVAL 1 MONTH AND (ended IS NULL OR ended >= month + INTERVAL 1 MONTH)
WHERE status IN ('Not Uploaded to ATS', 'ATS Rejection Appeal', 'Unopened', 'Undecided', 'Awaiting Feedback', 'Agency Phone Interview',
                 'Sent to Employer', 'Phone Interview', 'In-Person Interview', 'Final Consideration', 'Offer Extended')
GROUP BY company_id, month, status
