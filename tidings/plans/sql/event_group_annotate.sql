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
), day AS (SELECT * FROM parsed WHERE dt = (SELECT max(dt) FROM landed_lines)),
g AS (
    SELECT event_type, subject_id,
           coalesce(list_sort(list_distinct(list(url) FILTER (WHERE url IS NOT NULL))), []) AS group_urls,
           coalesce(list_sort(list(unique_id) FILTER (WHERE unique_id IS NOT NULL)), []) AS group_sources
    FROM day GROUP BY event_type, subject_id
)
SELECT d.id, d.event_type, d.subject_id, d.url, g.group_urls, g.group_sources
FROM day d JOIN g ON d.event_type IS NOT DISTINCT FROM g.event_type AND d.subject_id IS NOT DISTINCT FROM g.subject_id
