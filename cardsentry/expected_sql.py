"""DuckDB SQL stating what each named job returns, keyed by job name.

The SQL reads the raw tables registered as views under their own names
(``card_txns``, ``alert_store``, ...).  It is used to check the Spark jobs on
small tables; it is not how the jobs run.
"""

from __future__ import annotations

from cardsentry.operators import expected_sql as ops
from cardsentry.sources import expected_sql as src


def all_queries() -> dict[str, str]:
    return {
        "ingest_transactions": src.INGEST_TRANSACTIONS,
        "validate_alert_msgs": src.INVALID_ALERT_MESSAGES,
        "conform_profile_versions": ops.CONFORM_PROFILE_VERSIONS,
        "transaction_quality_report": ops.TRANSACTION_QUALITY_REPORT,
        "duplicate_transactions": ops.DUPLICATE_TRANSACTIONS,
        "hot_accounts": ops.HOT_ACCOUNTS,
        "prior_stats": ops.PRIOR_STATS,
        "prior_locations": ops.PRIOR_LOCATIONS,
        "running_profiles": ops.RUNNING_PROFILES,
        "account_profiles": ops.ACCOUNT_PROFILES,
        "last_seen_locations": ops.LAST_SEEN_LOCATIONS,
        "latest_profiles": ops.LATEST_PROFILES,
        "profile_reconciliation": ops.PROFILE_RECONCILIATION,
        "amount_alerts": ops.AMOUNT_ALERTS,
        "geo_alerts": ops.GEO_ALERTS,
        "velocity_alerts": ops.VELOCITY_ALERTS,
        "velocity_counts": ops.VELOCITY_COUNTS,
        "busy_windows": ops.BUSY_WINDOWS,
        "velocity_window_positions": ops.VELOCITY_WINDOW_POSITIONS,
        "late_transactions": ops.LATE_TRANSACTIONS,
        "account_velocity_peaks": ops.ACCOUNT_VELOCITY_PEAKS,
        "detect_alerts": ops.DETECT_ALERTS,
        "multi_reason_transactions": ops.MULTI_REASON_TRANSACTIONS,
        "backfill_alerts": ops.BACKFILL_ALERTS,
        "snapshot_profile_alerts": ops.SNAPSHOT_PROFILE_ALERTS,
        "asof_profile_alerts": ops.ASOF_PROFILE_ALERTS,
        "store_alerts": ops.STORE_ALERTS,
        "orphan_alerts": ops.ORPHAN_ALERTS,
        "account_alert_totals": ops.ACCOUNT_ALERT_TOTALS,
        "page_info": ops.PAGE_INFO,
        "alert_page": ops.ALERT_PAGE,
        "sorted_alerts": ops.SORTED_ALERTS,
        "latest_alerts": ops.LATEST_ALERTS,
        "account_drilldown": ops.ACCOUNT_DRILLDOWN,
        "severity_counts": ops.SEVERITY_COUNTS,
        "account_alerts": ops.ACCOUNT_ALERTS,
        "reason_alerts": ops.REASON_ALERTS,
        "min_risk_alerts": ops.MIN_RISK_ALERTS,
        "alert_report": ops.ALERT_REPORT,
        "reason_counts": ops.REASON_COUNTS,
        "alert_total": ops.ALERT_TOTAL,
        "reason_shares": ops.REASON_SHARES,
        "replayed_alerts": ops.REPLAYED_ALERTS,
        "account_risk_summary": ops.ACCOUNT_RISK_SUMMARY,
        "daily_reason_counts": ops.DAILY_REASON_COUNTS,
        "top_alerted_accounts": ops.TOP_ALERTED_ACCOUNTS,
        "account_alert_rates": ops.ACCOUNT_ALERT_RATES,
        "geo_alert_corridors": ops.GEO_ALERT_CORRIDORS,
        "velocity_alerts_by_partition_clock": ops.VELOCITY_ALERTS_BY_PARTITION_CLOCK,
        "velocity_clock_comparison": ops.VELOCITY_CLOCK_COMPARISON,
        "tune_rule_thresholds": ops.TUNE_RULE_THRESHOLDS,
        "alert_incidents": ops.ALERT_INCIDENTS,
        "account_alert_rate": ops.ACCOUNT_ALERT_RATE,
        "rekey_alert_store": ops.REKEY_ALERT_STORE,
        "alert_reconciliation": ops.ALERT_RECONCILIATION,
        "alert_evidence": ops.ALERT_EVIDENCE,
        "compromised_merchants": ops.COMPROMISED_MERCHANTS,
        "fraud_features": ops.FRAUD_FEATURES,
        "partition_health": ops.PARTITION_HEALTH,
    }
