-- Each award request with each direct reply; Pending when unanswered or uncoded.
SELECT hm.hire_message_id,
       r.message_id AS reply_message_id,
       r.creation_date AS reply_date,
       r.hire_response_type_code AS response_code,
       coalesce(r.hire_response_type_code, 'Pending') AS award_response
FROM hire_message hm
LEFT JOIN message r ON r.parent_message_id = hm.message_id
