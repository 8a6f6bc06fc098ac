SELECT company_id, status, pub_date, score,
       CAST(row_number() OVER (
           PARTITION BY company_id
           ORDER BY coalesce(contains(status, '存续'), false) DESC,
                    pub_date DESC NULLS LAST, score DESC NULLS LAST, status DESC NULLS LAST
       ) AS INTEGER) AS rk
FROM company_scores
