WITH RECURSIVE dir AS (
    SELECT DISTINCT company_name FROM (
        SELECT company_name FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
        UNION ALL SELECT company_name FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)) u
    WHERE company_name IS NOT NULL
), listed AS (
    SELECT subject_id AS node FROM announcement_events
    WHERE subject_id IS NOT NULL AND subject_id <> '' AND event_subject IN (SELECT company_name FROM dir)
    UNION
    SELECT object_id FROM announcement_events
    WHERE object_id IS NOT NULL AND object_id <> '' AND event_object IN (SELECT company_name FROM dir)
), edges AS (
    SELECT subject_id AS src, object_id AS dst FROM announcement_events
    WHERE subject_id IS NOT NULL AND subject_id <> '' AND object_id IS NOT NULL AND object_id <> ''
      AND subject_id <> object_id
    UNION
    SELECT object_id, subject_id FROM announcement_events
    WHERE subject_id IS NOT NULL AND subject_id <> '' AND object_id IS NOT NULL AND object_id <> ''
      AND subject_id <> object_id
), bfs(node, src, hops) AS (
    SELECT node, node, 0 FROM listed
    UNION
    SELECT e.dst, b.src, b.hops + 1 FROM bfs b JOIN edges e ON b.node = e.src WHERE b.hops < 3
), best AS (
    SELECT node, min(hops) AS hops FROM bfs GROUP BY node
)
SELECT best.node AS company_id, min(bfs.src) AS listed_id, CAST(best.hops AS INTEGER) AS hops
FROM best JOIN bfs ON bfs.node = best.node AND bfs.hops = best.hops
WHERE best.hops >= 1
GROUP BY best.node, best.hops
