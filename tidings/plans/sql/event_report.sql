WITH day AS (
    SELECT line, string_split(line, chr(1)) AS f FROM landed_lines
    WHERE dt = (SELECT max(dt) FROM landed_lines)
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
SELECT 'GG' || CAST(r.id AS VARCHAR) AS "舆情事件ID",
       r.stock_name AS "公司1简称",
       r.event_subject AS "公司1",
       r.subject_id AS "公司1 ID",
       CASE WHEN r.news_type = 5 THEN 'A股上市公司' WHEN r.news_type = 6 THEN '港股上市公司' ELSE '' END AS "公司1 类型",
       '' AS "公司1 关联上市公司", '' AS "与公司1的关系", '' AS "公司2简称", '' AS "公司2", '' AS "公司2 ID",
       '' AS "公司2类型", '' AS "公司2 关联上市公司", '' AS "与公司2的关系",
       r.event_type AS "事件类型", '' AS "事件属性", '' AS "事件热度", '公告' AS "来源类型",
       '[' || array_to_string(coalesce(g.urls, []), ', ') || ']' AS "事件网址",
       '[' || array_to_string(coalesce(g.sources, []), ', ') || ']' AS "新闻来源",
       '' AS "事件原文"
FROM ranked r
JOIN groups g ON r.event_type IS NOT DISTINCT FROM g.event_type AND r.subject_id IS NOT DISTINCT FROM g.subject_id
WHERE r.r = 1
