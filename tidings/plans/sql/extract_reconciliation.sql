WITH src AS (
    SELECT strftime(a.pubdate + INTERVAL 460 MINUTE, '%Y%m%d') AS dt, count(*) AS n
    FROM announcement_events e JOIN announcements a ON e.announcement_id = a.announcement_id
    WHERE a.news_type IN (5, 6) AND a.pubdate IS NOT NULL GROUP BY 1
), landed AS (
    SELECT dt, count(*) AS n FROM landed_lines GROUP BY dt
)
SELECT coalesce(src.dt, landed.dt) AS dt, coalesce(src.n, 0) AS source_rows, coalesce(landed.n, 0) AS landed_rows,
       coalesce(landed.n, 0) - coalesce(src.n, 0) AS difference
FROM src FULL OUTER JOIN landed ON src.dt = landed.dt
