SELECT company_id,
       count(*) AS records,
       count(*) FILTER (WHERE contains(status, '存续')) AS active_records,
       count(DISTINCT status) AS statuses,
       min(pub_date) AS first_date,
       max(pub_date) AS last_date
FROM company_scores
GROUP BY company_id
