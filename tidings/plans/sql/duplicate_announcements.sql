WITH v AS (
    SELECT announcement_id, count(*) AS versions FROM (SELECT DISTINCT * FROM announcements) d GROUP BY announcement_id
)
SELECT announcement_id, count(*) AS copies, any_value(v.versions) AS versions, count(DISTINCT url) AS urls,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM announcements JOIN v USING (announcement_id)
GROUP BY announcement_id HAVING count(*) >= 2
