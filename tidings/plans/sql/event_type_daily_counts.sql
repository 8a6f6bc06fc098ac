SELECT strftime(a.pubdate + INTERVAL 460 MINUTE, '%Y%m%d') AS dt, e.event_type,
       count(*) AS events,
       count(DISTINCT CASE WHEN e.subject_id <> '' THEN e.subject_id END) AS subjects,
       count(DISTINCT e.unique_id) AS sources
FROM announcement_events e JOIN announcements a ON e.announcement_id = a.announcement_id
WHERE a.news_type IN (5, 6) AND a.pubdate IS NOT NULL
GROUP BY 1, 2
