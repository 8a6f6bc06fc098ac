WITH s AS (
    SELECT trim(status, ' ') AS status, company_id,
           CASE WHEN regexp_full_match(score, '[0-9]+(\.[0-9]+)?') THEN CAST(score AS DOUBLE) END AS v
    FROM company_scores
)
SELECT status, count(*) AS records, count(DISTINCT company_id) AS companies,
       count(v) AS scored, avg(v) AS avg_score
FROM s
GROUP BY status
