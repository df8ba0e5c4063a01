"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each statement reads the tables as views under their own names and returns
the same columns as the Spark query of the same name. Tests run both and
compare.
"""

from __future__ import annotations

from sparkclean.operators import (
    casts,
    dedup,
    differences,
    fixes,
    history,
    integrity,
    normalize,
    nulls,
    outliers,
    patterns,
    profile,
    sketches,
    spellings,
)
from sparkclean.plans import cleanup, jobs, ledger, quality, reports
from sparkclean.sources import ingest, inject
from sparkclean.streaming import contacts as contact_streams
from sparkclean.streaming import orphans as orphan_streams
from sparkclean.streaming import purchases as purchase_streams


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "accounts_diff": differences.ACCOUNTS_DIFF_SQL,
        "column_patterns": patterns.COLUMN_PATTERNS_SQL,
        "ledger_by_month": ledger.LEDGER_BY_MONTH_SQL,
        "account_balance_history": history.ACCOUNT_BALANCE_HISTORY_SQL,
        "decimal_comma_prices": normalize.DECIMAL_COMMA_PRICES_SQL,
        "golden_contacts": fixes.GOLDEN_CONTACTS_SQL,
        "purchase_ledger_usd": ledger.PURCHASE_LEDGER_USD_SQL,
        "unify_spellings": spellings.UNIFY_SPELLINGS_SQL,
        "null_counts": profile.NULL_COUNTS_SQL,
        "quality_summary": profile.QUALITY_SUMMARY_SQL,
        "null_pattern_counts": profile.NULL_PATTERN_COUNTS_SQL,
        "table_profile": profile.TABLE_PROFILE_SQL,
        "dedup_exact": dedup.DEDUP_EXACT_SQL,
        "dedup_casefold": dedup.DEDUP_CASEFOLD_SQL,
        "dedup_purchases": dedup.DEDUP_PURCHASES_SQL,
        "mark_duplicates": dedup.MARK_DUPLICATES_SQL,
        "validate_dates": normalize.VALIDATE_DATES_SQL,
        "validate_phones": normalize.VALIDATE_PHONES_SQL,
        "normalize_phones": normalize.NORMALIZE_PHONES_SQL,
        "normalize_lower": normalize.NORMALIZE_LOWER_SQL,
        "normalize_upper": normalize.NORMALIZE_UPPER_SQL,
        "parse_prices": normalize.PARSE_PRICES_SQL,
        "parse_prices_token": normalize.PARSE_PRICES_TOKEN_SQL,
        "convert_currency": normalize.CONVERT_CURRENCY_SQL,
        "cast_int": casts.CAST_INT_SQL,
        "cast_float": casts.CAST_FLOAT_SQL,
        "cast_string": casts.CAST_STRING_SQL,
        "find_orphans": integrity.FIND_ORPHANS_SQL,
        "remove_orphans": integrity.REMOVE_ORPHANS_SQL,
        "flag_out_of_range": outliers.FLAG_OUT_OF_RANGE_SQL,
        "flag_above_threshold": outliers.FLAG_ABOVE_THRESHOLD_SQL,
        "apply_account_fixes": fixes.APPLY_ACCOUNT_FIXES_SQL,
        "merge_chain_survivors": fixes.MERGE_CHAIN_SURVIVORS_SQL,
        "null_baseline": quality.NULL_BASELINE_SQL,
        "consistency_baseline": quality.CONSISTENCY_BASELINE_SQL,
        "integrity_baseline": quality.INTEGRITY_BASELINE_SQL,
        "remaining_issues": quality.REMAINING_ISSUES_SQL,
        "completeness_score": quality.COMPLETENESS_SCORE_SQL,
        "consistency_score": quality.CONSISTENCY_SCORE_SQL,
        "issue_snapshot": quality.ISSUE_SNAPSHOT_SQL,
        "completeness_cleanup": cleanup.COMPLETENESS_CLEANUP_SQL,
        "integrity_cleanup": cleanup.INTEGRITY_CLEANUP_SQL,
        "integrity_score": cleanup.INTEGRITY_SCORE_SQL,
        "quality_scorecard": jobs.QUALITY_SCORECARD_SQL,
        "customer_order_value": reports.CUSTOMER_ORDER_VALUE_SQL,
        "usd_balance_by_country": reports.USD_BALANCE_BY_COUNTRY_SQL,
        "outlier_counts_by_country": reports.OUTLIER_COUNTS_BY_COUNTRY_SQL,
        "orphan_rate_by_month": reports.ORPHAN_RATE_BY_MONTH_SQL,
        "product_sales": reports.PRODUCT_SALES_SQL,
        "late_purchase_report": reports.LATE_PURCHASE_REPORT_SQL,
        "duplicate_phone_groups": reports.DUPLICATE_PHONE_GROUPS_SQL,
        "quarantine_purchases": reports.QUARANTINE_PURCHASES_SQL,
        "price_style_breakdown": reports.PRICE_STYLE_BREAKDOWN_SQL,
        "fix_conflicts": reports.FIX_CONFLICTS_SQL,
        "normalize_dates": normalize.NORMALIZE_DATES_SQL,
        "date_style_breakdown": profile.DATE_STYLE_BREAKDOWN_SQL,
        "consistency_cleanup": cleanup.CONSISTENCY_CLEANUP_SQL,
        "quarantine_contacts": reports.QUARANTINE_CONTACTS_SQL,
        "apply_merge_requests": fixes.APPLY_MERGE_REQUESTS_SQL,
        "fill_nulls": nulls.FILL_NULLS_SQL,
        "drop_nulls_column": nulls.DROP_NULLS_COLUMN_SQL,
        "drop_nulls_any": nulls.DROP_NULLS_ANY_SQL,
        "heavy_emails": sketches.HEAVY_EMAILS_SQL,
        "type_conformance": quality.TYPE_CONFORMANCE_SQL,
        "inject_formats": inject.INJECT_FORMATS_SQL,
        "inject_orphans": inject.INJECT_ORPHANS_SQL,
        "preview": profile.PREVIEW_SQL,
        "column_profile": profile.COLUMN_PROFILE_SQL,
        "column_nulls": profile.COLUMN_NULLS_SQL,
        "column_cardinality": profile.COLUMN_CARDINALITY_SQL,
        "ingest_contacts": ingest.INGEST_CONTACTS_SQL,
        "inject_nulls": inject.INJECT_NULLS_SQL,
        "inject_violations": inject.INJECT_VIOLATIONS_SQL,
        "inject_duplicates": inject.INJECT_DUPLICATES_SQL,
        "ingest_purchases_stream": purchase_streams.INGEST_PURCHASES_STREAM_SQL,
        "stream_purchase_hourly": purchase_streams.STREAM_PURCHASE_HOURLY_SQL,
        "stream_quality_monitor": purchase_streams.STREAM_QUALITY_MONITOR_SQL,
        "stream_contact_dedup": contact_streams.STREAM_CONTACT_DEDUP_SQL,
        "release_orphaned_orders": orphan_streams.RELEASE_ORPHANED_ORDERS_SQL,
        "stream_account_fix_upsert": fixes.APPLY_ACCOUNT_FIXES_SQL,
    }
