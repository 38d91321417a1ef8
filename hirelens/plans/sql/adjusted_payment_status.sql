-- Payment status of each hire and distinct payment record, judged against the hire's creation time.
WITH pd AS (SELECT DISTINCT * FROM payment)
SELECT h.hire_id, pd.payment_status, pd.count_as_on_time, pd.last_payment_date,
  CASE WHEN pd.payment_status = 'P' AND pd.count_as_on_time = 'Y' THEN 'Paid - On Time'
       WHEN pd.payment_status = 'P' AND pd.count_as_on_time = 'N' AND pd.last_payment_date <= h.creation_date THEN 'Paid - On Time'
       WHEN pd.payment_status = 'P' AND pd.count_as_on_time = 'N' AND pd.last_payment_date > h.creation_date THEN 'Paid - Late'
       WHEN pd.payment_status = 'R' THEN 'Refunded'
       WHEN pd.payment_status = 'U' THEN 'Unpaid'
       WHEN pd.payment_status = 'PP' THEN 'Partial Payment'
       ELSE pd.payment_status END AS adjusted_status
FROM hire h JOIN pd ON pd.hire_id = h.hire_id
