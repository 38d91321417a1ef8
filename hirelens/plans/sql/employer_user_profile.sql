-- Hiring managers of employer companies with name, normalised email, flags, company and login recency.
SELECT p.person_id AS employer_user_id, p.company_id, c.name AS company_name,
       coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS full_name,
       lower(trim(p.email_address)) AS email, p.person_status_code,
       coalesce(p.person_status_code = 'A', false) AS is_active,
       coalesce(p.internal_user_flag = 'Y', false) AS is_internal,
       coalesce(p.terminated_flag = 'Y', false) AS is_terminated,
       c.workflow_handler_name AS company_handler, c.payment_term,
       p.initial_activation_date, p.last_login,
       CAST(current_date - CAST(p.last_login AS DATE) AS INTEGER) AS days_since_login,
       p.hiring_manager_referral_code, p.workflow_handler_name AS user_handler
FROM person p JOIN company c ON c.company_id = p.company_id AND c.company_type_code = 'E'
