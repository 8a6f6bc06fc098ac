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
), d AS (SELECT max(dt) AS day FROM landed_lines),
w AS (
    SELECT p.* FROM parsed p, d
    WHERE p.dt <= d.day AND p.dt >= strftime(strptime(d.day, '%Y%m%d') - INTERVAL 6 DAY, '%Y%m%d')
), g AS (SELECT DISTINCT event_type, subject_id FROM parsed, d WHERE dt = d.day)
SELECT g.event_type, g.subject_id, CAST(count(DISTINCT w.dt) AS INTEGER) AS days_seen, count(*) AS events_7d
FROM g JOIN w ON g.event_type IS NOT DISTINCT FROM w.event_type AND g.subject_id IS NOT DISTINCT FROM w.subject_id
GROUP BY g.event_type, g.subject_id
