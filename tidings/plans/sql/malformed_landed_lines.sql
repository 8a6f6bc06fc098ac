WITH l AS (SELECT dt, line, string_split(line, chr(1)) AS f FROM landed_lines),
c AS (
    SELECT dt, line, CAST(len(f) AS INTEGER) AS fields,
           CASE WHEN len(f) <> 11 THEN 'field_count'
                WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_id'
                WHEN NOT (f[5] = '\N' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)) THEN 'bad_news_type'
           END AS reason
    FROM l
)
SELECT dt, line, fields, reason FROM c WHERE reason IS NOT NULL
