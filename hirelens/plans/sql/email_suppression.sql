-- Days since last login per user; no suppression list is given, so both indicators are 0.
SELECT person_id,
       CAST(current_date - CAST(last_login AS DATE) AS INTEGER) AS days_since_login,
       0 AS email_suppressed,
       0 AS suppressed_and_idle
FROM person
