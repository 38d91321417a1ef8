-- Fiscal year of each hire's start date, for years starting in April and in June.
SELECT hire_id,
       CAST(year(hire_date) - CASE WHEN month(hire_date) < 4 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year_apr,
       CAST(year(hire_date) - CASE WHEN month(hire_date) < 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year_jun
FROM hire
