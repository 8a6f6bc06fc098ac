WITH u AS (SELECT url, trim(url, ' ') AS t FROM announcements WHERE url IS NOT NULL)
SELECT CASE WHEN strpos(t, '://') > 0 THEN lower(split_part(substr(t, strpos(t, '://') + 3), '/', 1)) ELSE '' END AS host,
       count(*) AS announcements, count(DISTINCT url) AS urls
FROM u GROUP BY 1
