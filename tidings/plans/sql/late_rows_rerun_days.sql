WITH q AS (
    SELECT *, strftime(pubdate + INTERVAL 460 MINUTE, '%Y%m%d') AS dt,
           CAST(CAST(pubdate + INTERVAL 460 MINUTE AS DATE) AS TIMESTAMP) + INTERVAL 980 MINUTE AS close
    FROM announcements WHERE news_type IN (5, 6) AND pubdate IS NOT NULL
), late AS (
    SELECT dt, count(*) AS late_announcements FROM q WHERE created_at >= close GROUP BY dt
), missed AS (
    SELECT q.dt, count(*) AS missed_events
    FROM announcement_events e JOIN q ON e.announcement_id = q.announcement_id
    WHERE q.created_at >= q.close GROUP BY q.dt
)
SELECT late.dt, late.late_announcements, CAST(coalesce(missed.missed_events, 0) AS BIGINT) AS missed_events
FROM late LEFT JOIN missed USING (dt)
