SELECT doc_id, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS clause
FROM (SELECT doc_id, line_no, regexp_split_to_array(line, '[，。：]') AS parts FROM article_lines)
