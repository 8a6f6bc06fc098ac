WITH l AS (
    SELECT path, line_no, regexp_replace(line, '\r$', '') AS line FROM score_files
), f AS (
    SELECT path, line_no, line,
           len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1)) AS n
    FROM l
), h AS (
    SELECT path, arg_min(n, line_no) AS header_fields, min(line_no) AS header_no FROM f GROUP BY path
)
SELECT f.path, count(*) FILTER (WHERE f.line_no <> h.header_no AND f.line <> '' AND f.n <= h.header_fields) AS records
FROM f JOIN h USING (path)
GROUP BY f.path
