WITH sides AS (
    SELECT event_subject AS name, subject_id AS id FROM announcement_events
    UNION ALL SELECT event_object, object_id FROM announcement_events
), known AS (
    SELECT replace(replace(trim(name, ' 　'), '(', '（'), ')', '）') AS norm, count(DISTINCT id) AS ids, min(id) AS id
    FROM sides WHERE id <> '' GROUP BY 1
)
SELECT e.id, announcement_id, event_subject,
       CASE WHEN subject_id IS NOT NULL AND subject_id <> '' THEN subject_id WHEN k.ids = 1 THEN k.id ELSE subject_id END AS subject_id,
       event_object, object_id, event_type, unique_id, search_id,
       CASE WHEN subject_id IS NOT NULL AND subject_id <> '' THEN 'given' WHEN k.ids = 1 THEN 'by_name'
            WHEN k.ids > 1 THEN 'ambiguous' ELSE 'unknown' END AS id_source
FROM announcement_events e
LEFT JOIN known k ON k.norm <> '' AND k.norm = replace(replace(trim(event_subject, ' 　'), '(', '（'), ')', '）')
