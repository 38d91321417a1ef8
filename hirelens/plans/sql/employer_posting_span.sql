-- First and last live posting time of every employer company.
SELECT c.company_id, c.name AS employer_name, c.workflow_handler_name AS customer_type,
       c.creation_date AS employer_created,
       (SELECT min(coalesce(p.posting_effective_date, p.creation_date)) FROM job_posting p
         WHERE p.company_id = c.company_id AND p.posting_status_code NOT IN ('DR', 'DD', 'TD')) AS first_post_at,
       (SELECT max(coalesce(p.posting_effective_date, p.creation_date)) FROM job_posting p
         WHERE p.company_id = c.company_id AND p.posting_status_code NOT IN ('DR', 'DD', 'TD')) AS last_post_at
FROM company c
WHERE c.company_type_code = 'E'
