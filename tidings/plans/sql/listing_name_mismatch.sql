WITH parsed AS (
    SELECT dt, line,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           nullif(f[2], '\N') AS stock_name,
           nullif(f[3], '\N') AS event_subject,
           nullif(f[4], '\N') AS subject_id,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS news_type,
           nullif(f[6], '\N') AS event_object,
           nullif(f[7], '\N') AS object_id,
           nullif(f[8], '\N') AS event_type,
           nullif(f[9], '\N') AS url,
           nullif(f[10], '\N') AS unique_id,
           nullif(f[11], '\N') AS search_id
    FROM (SELECT dt, line, string_split(line, chr(1)) AS f FROM landed_lines)
), day AS (
    SELECT * FROM parsed WHERE dt = (SELECT max(dt) FROM landed_lines) AND news_type IN (5, 6) AND event_subject IS NOT NULL
), names AS (
    SELECT DISTINCT company_name FROM (
        SELECT company_name FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
        UNION ALL SELECT company_name FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)) u
    WHERE company_name IS NOT NULL
), folded AS (
    SELECT replace(replace(trim(company_name, ' 　'), '(', '（'), ')', '）') AS norm, min(company_name) AS matched_name
    FROM names GROUP BY 1
)
SELECT event_subject, matched_name, count(*) AS events
FROM day JOIN folded ON replace(replace(trim(event_subject, ' 　'), '(', '（'), ')', '）') = folded.norm
WHERE event_subject NOT IN (SELECT company_name FROM names)
GROUP BY event_subject, matched_name
