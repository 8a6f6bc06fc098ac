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
), c AS (
    SELECT p.*, CASE WHEN len(string_split(line, chr(1))) <> 11 THEN 1
                WHEN NOT (regexp_full_match(string_split(line, chr(1))[1], '-?[0-9]+') AND TRY_CAST(string_split(line, chr(1))[1] AS BIGINT) IS NOT NULL) THEN 1
                WHEN NOT (string_split(line, chr(1))[5] = '\N' OR (regexp_full_match(string_split(line, chr(1))[5], '-?[0-9]+') AND TRY_CAST(string_split(line, chr(1))[5] AS INTEGER) IS NOT NULL)) THEN 1
                ELSE 0 END AS bad
    FROM parsed p
)
SELECT dt, count(*) AS lines, CAST(sum(bad) AS BIGINT) AS malformed,
       count(*) - count(DISTINCT line) AS repeated,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE subject_id IS NULL OR subject_id = '') AS null_subjects,
       count(*) FILTER (WHERE event_type IS NULL) AS null_event_types
FROM c GROUP BY dt
