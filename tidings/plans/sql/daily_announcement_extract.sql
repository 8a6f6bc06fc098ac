SELECT e.id, translate(a.stock_name, chr(10)||chr(13)||chr(1), '') AS stock_name,
       translate(e.event_subject, chr(10)||chr(13)||chr(1), '') AS event_subject,
       translate(e.subject_id, chr(10)||chr(13)||chr(1), '') AS subject_id,
       a.news_type,
       translate(e.event_object, chr(10)||chr(13)||chr(1), '') AS event_object,
       translate(e.object_id, chr(10)||chr(13)||chr(1), '') AS object_id,
       translate(e.event_type, chr(10)||chr(13)||chr(1), '') AS event_type,
       translate(a.url, chr(10)||chr(13)||chr(1), '') AS url,
       translate(e.unique_id, chr(10)||chr(13)||chr(1), '') AS unique_id,
       translate(e.search_id, chr(10)||chr(13)||chr(1), '') AS search_id
FROM announcement_events e JOIN announcements a ON e.announcement_id = a.announcement_id
WHERE a.news_type IN (5, 6)
  AND a.pubdate >= TIMESTAMP '2024-03-14 16:20:00' AND a.pubdate < TIMESTAMP '2024-03-15 16:20:00'
