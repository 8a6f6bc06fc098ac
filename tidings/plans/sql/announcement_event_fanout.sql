SELECT e.announcement_id, count(*) AS events, count(DISTINCT e.event_type) AS event_types,
       count(DISTINCT CASE WHEN e.subject_id <> '' THEN e.subject_id END) AS subjects,
       e.announcement_id IN (SELECT announcement_id FROM announcements WHERE announcement_id IS NOT NULL) AS known
FROM announcement_events e WHERE e.announcement_id IS NOT NULL
GROUP BY e.announcement_id
