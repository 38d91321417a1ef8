-- Recruiters of agency companies with name, normalised email, flags and login recency.
SELECT DISTINCT p.person_id AS recruiter_id, p.company_id, c.name AS agency_name,
       p.first_name || ' ' || p.last_name AS full_name,
       lower(trim(p.email_address)) AS email, p.person_status_code,
       coalesce(p.person_status_code = 'A', false) AS is_active,
       coalesce(p.internal_user_flag = 'Y', false) AS is_internal,
       coalesce(p.terminated_flag = 'Y', false) AS is_terminated,
       p.initial_activation_date, p.last_login,
       CAST(current_date - CAST(p.last_login AS DATE) AS INTEGER) AS days_since_login,
       p.recruiter_referral_code, p.workflow_handler_name
FROM person p JOIN company c ON c.company_id = p.company_id AND c.company_type_code = 'R'
