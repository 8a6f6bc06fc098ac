"""Named jobs, for the command line and the test suite.

Every entry takes ``(spark, data_root)`` and returns a DataFrame; jobs with
parameters use their defaults.
"""

from __future__ import annotations

from tidings.plans import (
    activity,
    announcements,
    articles,
    companies,
    estimates,
    extract,
    history,
    landing,
    listings,
    models,
    partitioning,
    patterns,
    relations,
    upserts,
)

QUERIES = {
    "company_status_ranking": companies.company_status_ranking,
    "current_company_status": companies.current_company_status,
    "company_status_summary": companies.company_status_summary,
    "score_by_status": companies.score_by_status,
    "status_priority_flag": companies.status_priority_flag,
    "company_profile": companies.company_profile,
    "company_status_history": companies.company_status_history,
    "landed_day_scan": landing.landed_day_scan,
    "malformed_landed_lines": landing.malformed_landed_lines,
    "landed_day_validation": landing.landed_day_validation,
    "listing_directory": listings.listing_directory,
    "latest_snapshot_scan": listings.latest_snapshot_scan,
    "listing_snapshot_changes": listings.listing_snapshot_changes,
    "listed_company_coverage": listings.listed_company_coverage,
    "subject_listing_enrich": listings.subject_listing_enrich,
    "listing_name_mismatch": listings.listing_name_mismatch,
    "digest_history": history.digest_history,
    "listing_type_drift": history.listing_type_drift,
    "digest_day_changes": history.digest_day_changes,
    "report_delivery_log": history.report_delivery_log,
    "daily_announcement_extract": extract.daily_announcement_extract,
    "multi_day_extract": extract.multi_day_extract,
    "business_day_window": extract.business_day_window,
    "business_day_assign": extract.business_day_assign,
    "late_announcements": extract.late_announcements,
    "late_rows_rerun_days": extract.late_rows_rerun_days,
    "orphan_event_quarantine": extract.orphan_event_quarantine,
    "extract_reconciliation": extract.extract_reconciliation,
    "event_type_daily_counts": extract.event_type_daily_counts,
    "duplicate_announcements": announcements.duplicate_announcements,
    "announcement_latest_version": announcements.announcement_latest_version,
    "url_host_counts": announcements.url_host_counts,
    "announcement_event_fanout": announcements.announcement_event_fanout,
    "repeated_event_content": announcements.repeated_event_content,
    "subject_name_variants": announcements.subject_name_variants,
    "counterparty_pairs": announcements.counterparty_pairs,
    "counterparty_exposure": relations.counterparty_exposure,
    "subject_id_repair": announcements.subject_id_repair,
    "event_polarity_label": activity.event_polarity_label,
    "daily_polarity_summary": activity.daily_polarity_summary,
    "company_event_timeline": activity.company_event_timeline,
    "top_subjects_daily": activity.top_subjects_daily,
    "negative_event_alerts": activity.negative_event_alerts,
    "event_recurrence_7d": activity.event_recurrence_7d,
    "clause_split": articles.clause_split,
    "clause_frequency": articles.clause_frequency,
    "clause_counts_per_doc": articles.clause_counts_per_doc,
    "approx_daily_distinct_subjects": estimates.approx_daily_distinct_subjects,
    "approx_group_size_quantiles": estimates.approx_group_size_quantiles,
    "heavy_subjects_approx": estimates.heavy_subjects_approx,
    "event_review_sample": estimates.event_review_sample,
    "company_status_upsert": upserts.company_status_upsert,
    "event_registry_upsert": upserts.event_registry_upsert,
    "announcement_mirror_merge": upserts.announcement_mirror_merge,
    "day_partition_overwrite": partitioning.day_partition_overwrite,
    "partition_registration": partitioning.partition_registration,
    "company_relation_components": relations.company_relation_components,
    "associated_listed_company": relations.associated_listed_company,
    "event_polarity_classifier": models.event_polarity_classifier,
    "title_event_type_model": models.title_event_type_model,
    "title_type_holdout": models.title_type_holdout,
    "fuzzy_listing_match": listings.fuzzy_listing_match,
    "misspelled_company_names": listings.misspelled_company_names,
    "listing_periods": listings.listing_periods,
    "event_bursts": patterns.event_bursts,
    "event_type_sequences": patterns.event_type_sequences,
    "distinct_subjects_by_span": estimates.distinct_subjects_by_span,
    "listed_relation_path": relations.listed_relation_path,
    "relation_sentiment": relations.relation_sentiment,
    "landing_gap_days": landing.landing_gap_days,
    "subject_id_merge_review": announcements.subject_id_merge_review,
}
