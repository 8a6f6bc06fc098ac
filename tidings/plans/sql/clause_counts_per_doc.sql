SELECT doc_id, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ 　]*')) AS blank_lines,
       CAST(sum(len(list_filter(regexp_split_to_array(line, '[，。：]'), lambda x: x <> ''))) AS BIGINT) AS clauses,
       CAST(sum(length(line)) AS BIGINT) AS chars
FROM article_lines GROUP BY doc_id
