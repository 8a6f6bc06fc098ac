WITH l AS (
    SELECT path, line_no, regexp_replace(line, '\r$', '') AS line FROM score_files
), h AS (
    SELECT path, min(line_no) AS header_no FROM l GROUP BY path
), raw AS (
    SELECT l.path, l.line_no,
           regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1) AS r
    FROM l JOIN h USING (path)
    WHERE l.line_no <> h.header_no AND l.line <> ''
), f AS (
    SELECT path, line_no,
           list_transform(r, lambda x: nullif(
               CASE WHEN starts_with(x, '"')
                    THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"')
                         || regexp_extract(x, '^"(?:[^"]|"")*"(.*)$', 1)
                    ELSE x END, '')) AS v
    FROM raw
)
SELECT path, line_no, v[1] AS company_id, v[2] AS status, v[3] AS pub_date, v[4] AS score,
       CAST(len(v) AS INTEGER) AS fields, len(v) = 4 AS well_formed
FROM f
