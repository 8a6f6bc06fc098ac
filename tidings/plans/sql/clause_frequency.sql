WITH c AS (SELECT doc_id, unnest(regexp_split_to_array(line, '[，。：]')) AS clause FROM article_lines)
SELECT clause, count(*) AS occurrences, count(DISTINCT doc_id) AS docs FROM c WHERE clause <> '' GROUP BY clause
