SELECT company_id, status,
       CAST(strpos(status, '存续') AS INTEGER) AS position,
       CASE WHEN strpos(status, '存续') > 0 THEN 2 ELSE 1 END AS flag
FROM company_scores
