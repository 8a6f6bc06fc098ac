WITH published AS (
    SELECT strftime(pubdate + INTERVAL 460 MINUTE, '%Y%m%d') AS dt, announcement_id FROM announcements
    WHERE news_type IN (5, 6) AND pubdate IS NOT NULL
)
SELECT dt, count(DISTINCT announcement_id) AS announcements FROM published
WHERE dt > (SELECT min(dt) FROM archived_lines) AND dt < (SELECT max(dt) FROM archived_lines)
  AND dt NOT IN (SELECT dt FROM archived_lines)
GROUP BY dt
