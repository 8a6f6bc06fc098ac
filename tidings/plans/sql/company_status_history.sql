WITH dated AS (
    SELECT company_id, status, score, CASE
        WHEN regexp_full_match(pub_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(pub_date AS DATE)
        WHEN regexp_full_match(pub_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN TRY_CAST(replace(pub_date, '/', '-') AS DATE)
        WHEN regexp_full_match(pub_date, '[0-9]{8}') THEN TRY_CAST(pub_date[1:4] || '-' || pub_date[5:6] || '-' || pub_date[7:8] AS DATE)
        END AS day
    FROM company_scores WHERE company_id IS NOT NULL AND status IS NOT NULL
), daily AS (
    SELECT * FROM dated WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id, day ORDER BY contains(status, '存续') DESC, score DESC NULLS LAST, status DESC) = 1
), changed AS (
    SELECT * FROM daily
    QUALIFY lag(status) OVER (PARTITION BY company_id ORDER BY day) IS DISTINCT FROM status
)
SELECT company_id, status, day AS valid_from, lead(day) OVER (PARTITION BY company_id ORDER BY day) AS valid_to
FROM changed
