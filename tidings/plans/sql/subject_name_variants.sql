SELECT subject_id, list_sort(list(DISTINCT event_subject) FILTER (WHERE event_subject IS NOT NULL)) AS names, count(*) AS events
FROM announcement_events WHERE subject_id IS NOT NULL AND subject_id <> ''
GROUP BY subject_id HAVING count(DISTINCT event_subject) >= 2
