WITH parsed AS (
    SELECT dt, line,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           nullif(f[2], '\N') AS stock_name,
           nullif(f[3], '\N') AS event_subject,
           nullif(f[4], '\N') AS subject_id,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS news_type,
           nullif(f[6], '\N') AS event_object,
           nullif(f[7], '\N') AS object_id,
           nullif(f[8], '\N') AS event_type,
           nullif(f[9], '\N') AS url,
           nullif(f[10], '\N') AS unique_id,
           nullif(f[11], '\N') AS search_id
    FROM (SELECT dt, line, string_split(line, chr(1)) AS f FROM landed_lines)
), p AS (SELECT *, CASE WHEN event_type IN ('企业合作','重大交易','并购重组','企业盈利','产品发布/升级','股权融资','债权融资','债务重组','企业荣誉','人才引进') THEN '利好'
            WHEN event_type IN ('停业破产','安全事故','工程质量','信息泄露','企业亏损','大量裁员','组织架构变动','制假售假','虚假宣传','环境污染','行业处罚','高管负面','财务欺诈','履行连带担保责任','歇业停业','重组失败','业绩下滑','资产负面','资金困难','账户风险','实际控制人变更','评级调整','涉嫌传销诈骗','涉嫌非法集资','信息披露违规','实际控制人涉及诉讼','证券交易违规','产品反馈','企业退市','股权变动','债务抵押','品牌声誉','实际控制人涉诉仲裁') THEN '利空'
            WHEN event_type IN ('产品销售','股权投资','债权投资','对外股票减持','对外股票增持') THEN '中性'
            ELSE '' END AS polarity FROM parsed WHERE subject_id IS NOT NULL AND subject_id <> '')
SELECT subject_id, dt, count(*) AS events, count(DISTINCT event_type) AS event_types,
       count(*) FILTER (WHERE polarity = '利好') AS favourable,
       count(*) FILTER (WHERE polarity = '利空') AS unfavourable
FROM p GROUP BY subject_id, dt
