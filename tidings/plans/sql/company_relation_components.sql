WITH RECURSIVE nodes AS (
    SELECT subject_id AS node FROM announcement_events WHERE subject_id IS NOT NULL AND subject_id <> ''
    UNION
    SELECT object_id FROM announcement_events WHERE object_id IS NOT NULL AND object_id <> ''
), edges AS (
    SELECT subject_id AS src, object_id AS dst FROM announcement_events
    WHERE subject_id IS NOT NULL AND subject_id <> '' AND object_id IS NOT NULL AND object_id <> ''
    UNION
    SELECT object_id, subject_id FROM announcement_events
    WHERE subject_id IS NOT NULL AND subject_id <> '' AND object_id IS NOT NULL AND object_id <> ''
), reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
)
SELECT node AS company_id, min(other) AS component, count(*) AS size
FROM reach GROUP BY node
