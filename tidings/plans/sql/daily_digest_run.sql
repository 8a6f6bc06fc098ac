WITH ext AS (
    SELECT e.id, a.stock_name, e.event_subject, e.subject_id, a.news_type, e.event_object, e.object_id,
           e.event_type, a.url, e.unique_id, e.search_id
    FROM announcement_events e JOIN announcements a ON e.announcement_id = a.announcement_id
    WHERE a.news_type IN (5, 6)
      AND a.pubdate >= TIMESTAMP '2024-03-14 16:20:00' AND a.pubdate < TIMESTAMP '2024-03-15 16:20:00'
), lines AS (
    SELECT concat_ws(chr(1),
        coalesce(CAST(id AS VARCHAR), '\N'),
        coalesce(translate(stock_name, chr(10)||chr(13)||chr(1), ''), '\N'),
        coalesce(translate(event_subject, chr(10)||chr(13)||chr(1), ''), '\N'),
        coalesce(translate(subject_id, chr(10)||chr(13)||chr(1), ''), '\N'),
        coalesce(CAST(news_type AS VARCHAR), '\N'),
        coalesce(translate(event_object, chr(10)||chr(13)||chr(1), ''), '\N'),
        coalesce(translate(object_id, chr(10)||chr(13)||chr(1), ''), '\N'),
        coalesce(translate(event_type, chr(10)||chr(13)||chr(1), ''), '\N'),
        coalesce(translate(url, chr(10)||chr(13)||chr(1), ''), '\N'),
        coalesce(translate(unique_id, chr(10)||chr(13)||chr(1), ''), '\N'),
        coalesce(translate(search_id, chr(10)||chr(13)||chr(1), ''), '\N')) AS line
    FROM ext
), day AS (
    SELECT line, string_split(line, chr(1)) AS f FROM lines
), parsed AS (
    SELECT line,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           nullif(f[2], '\N') AS stock_name,
           nullif(f[3], '\N') AS event_subject,
           nullif(f[4], '\N') AS subject_id,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS news_type,
           nullif(f[8], '\N') AS event_type,
           nullif(f[9], '\N') AS url,
           nullif(f[10], '\N') AS unique_id
    FROM day
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_type, subject_id ORDER BY id ASC NULLS LAST, line) AS r
    FROM parsed
), groups AS (
    SELECT event_type, subject_id,
           list_sort(list_distinct(list(url) FILTER (WHERE url IS NOT NULL))) AS urls,
           list_sort(list(unique_id) FILTER (WHERE unique_id IS NOT NULL)) AS sources
    FROM parsed GROUP BY event_type, subject_id
), a AS (SELECT company_name, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)),
   h AS (SELECT company_name, 'h' AS market FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)),
   dir AS (
    SELECT company_name, bool_or(market = 'a') AS in_a, bool_or(market = 'h') AS in_h
    FROM (SELECT * FROM a UNION ALL SELECT * FROM h) u
    WHERE company_name IS NOT NULL GROUP BY company_name
)
SELECT 'GG' || CAST(r.id AS VARCHAR) AS id,
       r.stock_name AS event_subject_short,
       r.event_subject,
       r.subject_id,
       CASE WHEN d.in_a AND d.in_h THEN 'A+H股上市公司'
            WHEN d.in_a THEN 'A股上市公司'
            WHEN d.in_h THEN '港股上市公司'
            WHEN r.news_type = 5 THEN 'A股上市公司'
            WHEN r.news_type = 6 THEN '港股上市公司'
            ELSE '' END AS subject_type,
       '' AS subject_ass_public_company, '' AS with_event_subject_relation,
       '' AS event_object_short, '' AS event_object, '' AS object_id, '' AS object_type,
       '' AS object_ass_public_company, '' AS with_event_object_relation,
       r.event_type,
       '' AS event_property, '' AS event_repeat_count, '公告' AS source_type,
       coalesce(g.urls, []) AS related_news_url,
       coalesce(g.sources, []) AS news_source,
       '' AS event_main
FROM ranked r
JOIN groups g ON r.event_type IS NOT DISTINCT FROM g.event_type AND r.subject_id IS NOT DISTINCT FROM g.subject_id
LEFT JOIN dir d ON r.event_subject = d.company_name
WHERE r.r = 1
