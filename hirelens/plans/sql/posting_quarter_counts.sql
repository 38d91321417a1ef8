-- Per hiring manager: postings created in each quarter of the run date's year, and in that year.
SELECT hiring_manager_person_id,
       CAST(count(DISTINCT job_posting_id) FILTER (WHERE year(creation_date) = year(current_date) AND month(creation_date) BETWEEN 1 AND 3) AS BIGINT) AS q1_posts,
       CAST(count(DISTINCT job_posting_id) FILTER (WHERE year(creation_date) = year(current_date) AND month(creation_date) BETWEEN 4 AND 6) AS BIGINT) AS q2_posts,
       CAST(count(DISTINCT job_posting_id) FILTER (WHERE year(creation_date) = year(current_date) AND month(creation_date) BETWEEN 7 AND 9) AS BIGINT) AS q3_posts,
       CAST(count(DISTINCT job_posting_id) FILTER (WHERE year(creation_date) = year(current_date) AND month(creation_date) BETWEEN 10 AND 12) AS BIGINT) AS q4_posts,
       CAST(count(DISTINCT job_posting_id) FILTER (WHERE year(creation_date) = year(current_date)) AS BIGINT) AS year_posts
FROM job_posting
GROUP BY hiring_manager_person_id
