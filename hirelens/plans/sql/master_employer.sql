-- Each company's master user (lowest active person) and referral code (of the lowest person id).
SELECT c.company_id,
       (SELECT min(p.person_id) FROM person p
         WHERE p.company_id = c.company_id AND p.person_status_code = 'A') AS master_employer_id,
       (SELECT p.recruiter_referral_code FROM person p
         WHERE p.company_id = c.company_id ORDER BY p.person_id LIMIT 1) AS referral_code
FROM company c
