-- Employer companies with settings, handler, term, master user and referral code.
SELECT c.company_id, c.name, c.legal_company_name, c.company_website, c.parent_id, c.payment_term,
       c.workflow_handler_name AS company_handler,
       coalesce(c.retained_allowed_flag = 'Y', false) AS retained_allowed,
       coalesce(c.extend_credit_flag = 'Y', false) AS extend_credit,
       c.retained_gross_up_flag, c.creation_date,
       (SELECT min(p.person_id) FROM person p
         WHERE p.company_id = c.company_id AND p.person_status_code = 'A') AS master_employer_id,
       (SELECT p.recruiter_referral_code FROM person p
         WHERE p.company_id = c.company_id ORDER BY p.person_id LIMIT 1) AS referral_code
FROM company c
WHERE c.company_type_code = 'E'
