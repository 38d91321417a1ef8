-- Per employer company: award requests accepted, only declined, and pending.
WITH s AS (SELECT DISTINCT * FROM submission),
req AS (
  SELECT p.company_id, hm.hire_message_id,
         EXISTS (SELECT 1 FROM message r WHERE r.parent_message_id = hm.message_id AND r.hire_response_type_code = 'A') AS a,
         EXISTS (SELECT 1 FROM message r WHERE r.parent_message_id = hm.message_id AND r.hire_response_type_code = 'D') AS d,
         EXISTS (SELECT 1 FROM message r WHERE r.parent_message_id = hm.message_id AND r.hire_response_type_code IS NOT NULL) AS coded
  FROM hire_message hm
  JOIN s ON s.submission_id = hm.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id)
SELECT company_id,
       CAST(count(DISTINCT hire_message_id) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE a) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE d AND NOT a) AS BIGINT) AS declined_only,
       CAST(count(*) FILTER (WHERE NOT coded) AS BIGINT) AS pending
FROM req GROUP BY company_id
