-- Per posting: furthest reportable stage an active submission holds now, and when it entered it.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (SELECT DISTINCT * FROM submission_status_history),
stages(status, stage) AS (VALUES ('Not Uploaded to ATS', 1), ('Unopened', 4), ('Undecided', 5),
  ('Awaiting Feedback', 6), ('Agency Phone Interview', 7), ('Sent to Employer', 8), ('Phone Interview', 9),
  ('In-Person Interview', 10), ('Final Consideration', 11), ('Offer Extended', 12)),
ranked AS (
  SELECT s.job_posting_id, h.status, h.creation_date,
         row_number() OVER (PARTITION BY s.job_posting_id
                            ORDER BY st.stage DESC, h.creation_date DESC NULLS LAST) AS rn
  FROM h JOIN s ON s.submission_id = h.submission_id AND h.status = s.submission_status
  JOIN stages st ON st.status = h.status
  WHERE s.submission_status IN ('Not Uploaded to ATS', 'ATS Rejection Appeal', 'Unopened', 'Undecided',
        'Awaiting Feedback', 'Agency Phone Interview', 'Sent to Employer', 'Phone Interview',
        'In-Person Interview', 'Final Consideration', 'Offer Extended'))
SELECT job_posting_id, status AS current_furthest_status, creation_date AS current_furthest_status_date
FROM ranked WHERE rn = 1
