SELECT subject_id, object_id, count(*) AS events, count(DISTINCT event_type) AS event_types, min(id) AS first_id
FROM announcement_events
WHERE subject_id IS NOT NULL AND subject_id <> '' AND object_id IS NOT NULL AND object_id <> '' AND subject_id <> object_id
GROUP BY subject_id, object_id
