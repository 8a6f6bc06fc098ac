WITH total AS (SELECT count(*) AS n FROM announcement_events)
SELECT subject_id, CAST(count(*) AS DOUBLE) AS events_est
FROM announcement_events
WHERE subject_id IS NOT NULL AND subject_id <> ''
GROUP BY subject_id
HAVING count(*) >= 0.01 * (SELECT n FROM total)
