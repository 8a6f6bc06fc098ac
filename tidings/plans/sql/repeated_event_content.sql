SELECT min(id) AS first_id, list_sort(list(id)) AS ids, count(*) AS copies, announcement_id, subject_id, event_type
FROM announcement_events
GROUP BY announcement_id, event_subject, subject_id, event_object, object_id, event_type, unique_id, search_id
HAVING count(*) >= 2
