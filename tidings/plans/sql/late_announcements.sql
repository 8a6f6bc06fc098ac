WITH q AS (
    SELECT announcement_id, pubdate, created_at, strftime(pubdate + INTERVAL 460 MINUTE, '%Y%m%d') AS dt,
           CAST(CAST(pubdate + INTERVAL 460 MINUTE AS DATE) AS TIMESTAMP) + INTERVAL 980 MINUTE AS close
    FROM announcements WHERE news_type IN (5, 6) AND pubdate IS NOT NULL
)
SELECT announcement_id, pubdate, created_at, dt,
       CAST(floor(epoch_us(created_at - close) / 1000000) AS BIGINT) AS late_seconds
FROM q WHERE created_at >= close
