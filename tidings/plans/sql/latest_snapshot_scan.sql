SELECT company_name, stock_code, dt, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
UNION ALL
SELECT company_name, stock_code, dt, 'h' AS market FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)
