WITH d AS (
    SELECT 'a' AS market, company_name, dt FROM listed_a
    UNION ALL SELECT 'h', company_name, dt FROM listed_h
), days AS (
    SELECT market, max(dt) AS to_dt FROM d GROUP BY market
), days2 AS (
    SELECT d.market, max(d.dt) AS from_dt, any_value(days.to_dt) AS to_dt
    FROM d JOIN days USING (market) WHERE d.dt < days.to_dt GROUP BY d.market
), new AS (
    SELECT DISTINCT d.market, company_name FROM d JOIN days2 USING (market) WHERE dt = to_dt AND company_name IS NOT NULL
), old AS (
    SELECT DISTINCT d.market, company_name FROM d JOIN days2 USING (market) WHERE dt = from_dt AND company_name IS NOT NULL
)
SELECT n.market, n.company_name, 'added' AS change, days2.from_dt, days2.to_dt
FROM new n JOIN days2 USING (market)
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.market = n.market AND o.company_name = n.company_name)
UNION ALL
SELECT o.market, o.company_name, 'removed', days2.from_dt, days2.to_dt
FROM old o JOIN days2 USING (market)
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE o.market = n.market AND o.company_name = n.company_name)
