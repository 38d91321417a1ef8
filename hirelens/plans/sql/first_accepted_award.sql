-- Per submission, the earliest accepted award request and its earliest acceptance.
WITH acc AS (
  SELECT hm.submission_id, hm.hire_message_id, q.creation_date AS request_date,
         (SELECT min(r.creation_date) FROM message r
          WHERE r.parent_message_id = hm.message_id AND r.hire_response_type_code = 'A') AS accepted_date
  FROM hire_message hm
  LEFT JOIN message q ON q.message_id = hm.message_id
  WHERE EXISTS (SELECT 1 FROM message r
                WHERE r.parent_message_id = hm.message_id AND r.hire_response_type_code = 'A')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY submission_id
                               ORDER BY request_date ASC NULLS LAST, hire_message_id) AS rn
  FROM acc)
SELECT submission_id, hire_message_id, request_date, accepted_date FROM ranked WHERE rn = 1
