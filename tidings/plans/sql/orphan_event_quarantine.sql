SELECT e.*, CASE WHEN e.announcement_id IS NULL THEN 'no_announcement_id' ELSE 'unknown_announcement' END AS reason
FROM announcement_events e
WHERE e.announcement_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM announcements a WHERE a.announcement_id = e.announcement_id)
