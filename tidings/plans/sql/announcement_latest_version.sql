SELECT announcement_id, stock_name, stock_code, news_type, title, url, pubdate, created_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY announcement_id
        ORDER BY created_at DESC NULLS LAST, url DESC NULLS LAST, stock_name DESC NULLS LAST,
                 stock_code DESC NULLS LAST, news_type DESC NULLS LAST, title DESC NULLS LAST,
                 pubdate DESC NULLS LAST) AS r
    FROM announcements
) x WHERE r = 1
