WITH names AS (
    SELECT DISTINCT 'a' AS market, company_name FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a) AND company_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'h', company_name FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h) AND company_name IS NOT NULL
), per AS (
    SELECT event_subject, count(*) AS n FROM announcement_events GROUP BY event_subject
)
SELECT market, count(*) AS companies, count(per.n) AS covered, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS events
FROM names LEFT JOIN per ON names.company_name = per.event_subject
GROUP BY market
