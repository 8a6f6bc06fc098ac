WITH listings AS (
    SELECT 'a' AS market, company_name, dt FROM listed_a UNION ALL SELECT 'h', company_name, dt FROM listed_h
), days AS (
    SELECT market, dt, lead(dt) OVER (PARTITION BY market ORDER BY dt) AS next_dt,
           lag(dt) OVER (PARTITION BY market ORDER BY dt) AS last_dt
    FROM (SELECT DISTINCT market, dt FROM listings)
), held AS (
    SELECT DISTINCT market, company_name, dt FROM listings WHERE company_name IS NOT NULL
), begun AS (
    SELECT market, company_name, dt AS valid_from FROM held JOIN days USING (market, dt)
    WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.market = held.market AND h.company_name = held.company_name AND h.dt = days.last_dt)
), ended AS (
    SELECT market, company_name, next_dt AS valid_to FROM held JOIN days USING (market, dt)
    WHERE next_dt IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM held h WHERE h.market = held.market AND h.company_name = held.company_name AND h.dt = days.next_dt)
), periods AS (
    SELECT market, company_name, valid_from,
           (SELECT min(valid_to) FROM ended e WHERE e.market = begun.market AND e.company_name = begun.company_name AND e.valid_to > valid_from) AS valid_to
    FROM begun
), events AS (
    SELECT dt, nullif(string_split(line, chr(1))[3], '\N') AS event_subject, nullif(string_split(line, chr(1))[8], '\N') AS event_type
    FROM archived_lines
)
SELECT market, company_name, valid_from, valid_to, count(event_subject) AS events,
       count(*) FILTER (WHERE event_type IN ('停业破产', '安全事故', '工程质量', '信息泄露', '企业亏损', '大量裁员', '组织架构变动', '制假售假',
        '虚假宣传', '环境污染', '行业处罚', '高管负面', '财务欺诈', '履行连带担保责任', '歇业停业', '重组失败',
        '业绩下滑', '资产负面', '资金困难', '账户风险', '实际控制人变更', '评级调整', '涉嫌传销诈骗', '涉嫌非法集资',
        '信息披露违规', '实际控制人涉及诉讼', '证券交易违规', '产品反馈', '企业退市', '股权变动', '债务抵押', '品牌声誉',
        '实际控制人涉诉仲裁')) AS unfavourable
FROM periods LEFT JOIN events ON event_subject = company_name AND dt >= valid_from AND (valid_to IS NULL OR dt < valid_to)
GROUP BY market, company_name, valid_from, valid_to
