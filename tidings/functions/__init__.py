"""Column expressions: every function maps Columns to a Column and stays JVM-side."""

from tidings.functions.calendar import business_day, cutoff_bounds, day_key, window_filter, window_text
from tidings.functions.labels import (
    DUAL_LISTED_LABEL,
    MARKET_LABELS,
    POLARITY_LEXICON,
    code_to_label,
    event_polarity,
    keyword_priority_flag,
    listing_type_resolve,
    prefixed_id,
    substring_position,
)
from tidings.functions.text import (
    array_to_text,
    fold_company_name,
    norm_company_name,
    null_marker,
    strict_int,
    strict_long,
    strip_delimiters,
    trim_spaces,
    url_host,
)

__all__ = [
    "DUAL_LISTED_LABEL",
    "MARKET_LABELS",
    "POLARITY_LEXICON",
    "array_to_text",
    "business_day",
    "code_to_label",
    "cutoff_bounds",
    "day_key",
    "event_polarity",
    "fold_company_name",
    "keyword_priority_flag",
    "listing_type_resolve",
    "norm_company_name",
    "null_marker",
    "prefixed_id",
    "strict_int",
    "strict_long",
    "strip_delimiters",
    "substring_position",
    "trim_spaces",
    "url_host",
    "window_filter",
    "window_text",
]
