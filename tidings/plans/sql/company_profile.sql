WITH cur AS (
    SELECT company_id, status, pub_date FROM (
        SELECT *, row_number() OVER (
            PARTITION BY company_id
            ORDER BY coalesce(contains(status, '存续'), false) DESC,
                     pub_date DESC NULLS LAST, score DESC NULLS LAST, status DESC NULLS LAST) AS rk
        FROM company_scores WHERE company_id IS NOT NULL) r WHERE rk = 1
), ev AS (
    SELECT subject_id, count(*) AS events,
           count(*) FILTER (WHERE event_type IN ('停业破产','安全事故','工程质量','信息泄露','企业亏损','大量裁员','组织架构变动','制假售假','虚假宣传','环境污染','行业处罚','高管负面','财务欺诈','履行连带担保责任','歇业停业','重组失败','业绩下滑','资产负面','资金困难','账户风险','实际控制人变更','评级调整','涉嫌传销诈骗','涉嫌非法集资','信息披露违规','实际控制人涉及诉讼','证券交易违规','产品反馈','企业退市','股权变动','债务抵押','品牌声誉','实际控制人涉诉仲裁')) AS unfavourable
    FROM announcement_events GROUP BY subject_id
)
SELECT cur.company_id, cur.status AS current_status, cur.pub_date AS current_pub_date,
       coalesce(ev.events, 0) AS events, coalesce(ev.unfavourable, 0) AS unfavourable
FROM cur LEFT JOIN ev ON cur.company_id = ev.subject_id
