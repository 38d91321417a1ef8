-- Latest USD rate of each request's currency effective at the request time.
WITH r AS (SELECT source_currency_code AS src, effective_date, max(value) AS value
           FROM conversion_rate WHERE target_currency_code = 'USD' GROUP BY ALL),
q AS (SELECT hm.hire_message_id, upper(trim(hm.currency_code)) AS rate_currency, m.creation_date AS t
      FROM hire_message hm JOIN message m ON m.message_id = hm.message_id)
SELECT q.hire_message_id, q.rate_currency, r.effective_date AS matched_date,
       CAST(r.value AS DECIMAL(12,6)) AS usd_rate
FROM q ASOF LEFT JOIN r ON r.src = q.rate_currency AND q.t >= r.effective_date
