-- Finished stays per employer company and status.
WITH h AS (SELECT DISTINCT submission_status_history_id AS id, submission_id, status, creation_date AS changed_at
           FROM submission_status_history WHERE status IS NOT NULL),
numbered AS (SELECT h.*, row_number() OVER (PARTITION BY submission_id ORDER BY changed_at, id) AS n FROM h),
begun AS (SELECT a.*, row_number() OVER (PARTITION BY a.submission_id ORDER BY a.n) AS k
          FROM numbered a LEFT JOIN numbered b ON b.submission_id = a.submission_id AND b.n = a.n - 1
          WHERE b.status IS NULL OR b.status <> a.status),
stays AS (SELECT a.submission_id, a.status, (epoch_us(b.changed_at) - epoch_us(a.changed_at)) / 86400000000.0 AS days
          FROM begun a JOIN begun b ON b.submission_id = a.submission_id AND b.k = a.k + 1)
SELECT p.company_id, stays.status, count(*) AS stays, count(DISTINCT stays.submission_id) AS submissions,
       avg(days) AS mean_days, max(days) AS longest_days
FROM stays
JOIN (SELECT DISTINCT submission_id, job_posting_id FROM submission) s ON s.submission_id = stays.submission_id
JOIN job_posting p ON p.job_posting_id = s.job_posting_id
GROUP BY p.company_id, stays.status
