-- Whole days from posting creation to each hiring milestone of a hire.
WITH s AS (SELECT DISTINCT * FROM submission),
h AS (
  SELECT hr.*, s.job_posting_id, s.recruiter_person_id, s.creation_date AS sub_created,
         p.company_id AS pc, p.hiring_manager_person_id AS pm, p.creation_date AS posting_created,
         coalesce(p.posting_effective_date, p.creation_date) AS posted_at
  FROM hire hr
  JOIN s ON s.submission_id = hr.submission_id
  JOIN job_posting p ON p.job_posting_id = s.job_posting_id),
acc AS (
  SELECT hm.submission_id, min(r.creation_date) AS accepted
  FROM hire_message hm JOIN message r ON r.parent_message_id = hm.message_id AND r.hire_response_type_code = 'A'
  GROUP BY hm.submission_id),
offer AS (SELECT submission_id, min(offer_accepted_date) AS offer FROM hire_message GROUP BY submission_id)
SELECT h.hire_id,
       CAST(date_sub('day', h.posting_created, h.sub_created) AS INTEGER) AS time_to_inbox,
       CAST(date_sub('day', h.posting_created, acc.accepted) AS INTEGER) AS time_to_fill_on_award,
       CAST(date_sub('day', h.posting_created, h.hire_date) AS INTEGER) AS time_to_start,
       CAST(CASE WHEN date_sub('day', h.posting_created, h.hire_date) < 0 THEN 0
                 ELSE date_sub('day', h.posting_created, h.hire_date) END AS INTEGER) AS time_to_fill_on_start,
       CAST(date_sub('day', offer.offer, h.posting_created) AS INTEGER) AS time_to_offer_accepted
FROM h
LEFT JOIN acc ON acc.submission_id = h.submission_id
LEFT JOIN offer ON offer.submission_id = h.submission_id
