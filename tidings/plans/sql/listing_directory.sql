WITH a AS (SELECT company_name, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)),
     h AS (SELECT company_name, 'h' AS market FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h))
SELECT company_name, list_sort(list(market)) AS tags
FROM (SELECT * FROM a UNION ALL SELECT * FROM h) u
GROUP BY company_name
