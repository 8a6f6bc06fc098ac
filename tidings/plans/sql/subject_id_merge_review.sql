WITH lines AS (
    SELECT dt, nullif(string_split(line, chr(1))[4], '\N') AS id,
           nullif(replace(replace(trim(nullif(string_split(line, chr(1))[3], '\N'), ' 　'), '(', '（'), ')', '）'), '') AS name
    FROM archived_lines
), seen AS (
    SELECT * FROM lines WHERE id <> ''
), spans AS (
    SELECT id, min(dt) AS first_dt, max(dt) AS last_dt FROM seen GROUP BY id
), shared AS (
    SELECT a.id AS company_id, b.id AS other_id, list_sort(list(DISTINCT a.name)) AS names
    FROM seen a JOIN seen b ON a.name = b.name AND a.id < b.id GROUP BY 1, 2
)
SELECT company_id, other_id, names, a.first_dt, a.last_dt, b.first_dt AS other_first_dt, b.last_dt AS other_last_dt
FROM shared JOIN spans a ON a.id = company_id JOIN spans b ON b.id = other_id
WHERE NOT EXISTS (SELECT 1 FROM seen x JOIN seen y ON x.dt = y.dt WHERE x.id = company_id AND y.id = other_id)
