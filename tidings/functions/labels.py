"""Labels, flags and the event-polarity lexicon."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing labels by announcement news type: 5 is an A-share listed company,
# 6 a Hong Kong listed company.
MARKET_LABELS = {5: "A股上市公司", 6: "港股上市公司"}

# Listing labels by listing-directory tag ('a' A-share, 'h' Hong Kong), and the
# label for a company found in both markets.
TAG_LABELS = {"a": "A股上市公司", "h": "港股上市公司"}
DUAL_LISTED_LABEL = "A+H股上市公司"

# Source type written on every announcement-derived digest row.
ANNOUNCEMENT_SOURCE = "公告"

# Keyword that marks an active (存续, "in existence") registry status.
ACTIVE_KEYWORD = "存续"

# Event-type polarity lexicon, pipe-separated as the project keeps it:
# favourable (利好), unfavourable (利空) and neutral (中性) event types.
FAVOURABLE_TYPES = "企业合作|重大交易|并购重组|企业盈利|产品发布/升级|股权融资|债权融资|债务重组|企业荣誉|人才引进"
UNFAVOURABLE_TYPES = "停业破产|安全事故|工程质量|信息泄露|企业亏损|大量裁员|组织架构变动|制假售假|虚假宣传|环境污染|行业处罚|高管负面|财务欺诈|履行连带担保责任|歇业停业|重组失败|业绩下滑|资产负面|资金困难|账户风险|实际控制人变更|评级调整|涉嫌传销诈骗|涉嫌非法集资|信息披露违规|实际控制人涉及诉讼|证券交易违规|产品反馈|企业退市|股权变动|债务抵押|品牌声誉|实际控制人涉诉仲裁"
NEUTRAL_TYPES = "产品销售|股权投资|债权投资|对外股票减持|对外股票增持"

FAVOURABLE = "利好"
UNFAVOURABLE = "利空"
NEUTRAL = "中性"

POLARITY_LEXICON: dict[str, list[str]] = {
    FAVOURABLE: FAVOURABLE_TYPES.split("|"),
    UNFAVOURABLE: UNFAVOURABLE_TYPES.split("|"),
    NEUTRAL: NEUTRAL_TYPES.split("|"),
}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def code_to_label(col: Column | str, labels: Mapping[int, str] = MARKET_LABELS, default: str = "") -> Column:
    """Map codes to labels; anything else, NULL included, gives ``default``."""
    c = _c(col)
    out = None
    for code, label in labels.items():
        out = (F.when(c == F.lit(code), F.lit(label)) if out is None
               else out.when(c == F.lit(code), F.lit(label)))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def substring_position(col: Column | str, needle: str = ACTIVE_KEYWORD) -> Column:
    """1-based character position of ``needle``; 0 if absent, NULL for NULL."""
    return F.locate(needle, _c(col)).cast("int")


def keyword_priority_flag(col: Column | str, keyword: str = ACTIVE_KEYWORD) -> Column:
    """2 when the text contains ``keyword``, else 1 (NULL gives 1)."""
    return F.when(_c(col).contains(keyword), F.lit(2)).otherwise(F.lit(1))


def prefixed_id(col: Column | str, prefix: str = "GG") -> Column:
    """Prefix a row id; NULL stays NULL."""
    return F.concat(F.lit(prefix), _c(col).cast("string"))


def event_polarity(col: Column | str, lexicon: Mapping[str, list[str]] = POLARITY_LEXICON,
                   default: str = "") -> Column:
    """Class an event type by whole-value lexicon match; otherwise ``default``."""
    c = _c(col)
    out = None
    for label, terms in lexicon.items():
        cond = c.isin(list(terms))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def listing_type_resolve(tags: Column | str, news_type: Column | str,
                         fallback_labels: Mapping[int, str] = MARKET_LABELS,
                         tag_labels: Mapping[str, str] = TAG_LABELS,
                         dual_label: str = DUAL_LISTED_LABEL) -> Column:
    """Listing type of a company: both market tags give the dual label, one
    tag that market's label; no directory match (NULL tags) falls back to the
    announcement's news-type label, else ``''``."""
    t = _c(tags)
    has_a = F.array_contains(t, "a")
    has_h = F.array_contains(t, "h")
    out = (F.when(has_a & has_h, F.lit(dual_label))
           .when(has_a, F.lit(tag_labels["a"]))
           .when(has_h, F.lit(tag_labels["h"])))
    nt = _c(news_type)
    for code, label in fallback_labels.items():
        out = out.when(nt == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(""))
