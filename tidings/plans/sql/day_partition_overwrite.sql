SELECT dt, line FROM landed_lines WHERE dt <> '20240315'
UNION ALL
SELECT DISTINCT '20240315' AS dt, line FROM landed_lines WHERE dt = '20240315'
