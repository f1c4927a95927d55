"""Every runnable job by name; each takes (spark, folder of landing tables) and returns a DataFrame."""

from __future__ import annotations

from clinlake.plans import (
    care,
    changes,
    claims_analytics,
    claims_silver,
    cohorts,
    daily,
    directory,
    erasure,
    forecast,
    imputation,
    incremental,
    landing_audit,
    master_index,
    models,
    network,
    outcomes,
    patients_analytics,
    patients_silver,
    reconciliation,
    repairs,
    strict_load,
    trials_analytics,
    trials_silver,
    volumes,
)
from clinlake.streaming import intake, matching, upserts

JOBS = {
    # bronze to silver
    "silver_claims": claims_silver.silver_claims,
    "silver_patients": patients_silver.silver_patients,
    "silver_trials": trials_silver.silver_trials,
    "bronze_to_silver_run": models.bronze_to_silver_run,
    "schema_check_report": models.schema_check_report,
    "silver_partition_counts": models.silver_partition_counts,
    "strict_load_report": strict_load.strict_load_report,
    "daily_run": daily.daily_run,
    # staging and gold
    "stg_claims": models.stg_claims,
    "stg_patients": models.stg_patients,
    "stg_trials": models.stg_trials,
    "patient_cohort_summary": models.patient_cohort_summary,
    "patient_cohort_summary_completed_age": models.patient_cohort_summary_completed_age,
    "trial_completion_rates": models.trial_completion_rates,
    "gold_build_and_test": models.gold_build_and_test,
    "cohort_backfill": cohorts.cohort_backfill,
    "patient_claims_view": models.patient_claims_view,
    "patient_claims_preview": models.patient_claims_preview,
    "patient_sequence_ids": models.patient_sequence_ids,
    "bridge_join": models.bridge_join,
    # claims analytics and quality
    "claims_latest_per_facility_type": claims_analytics.claims_latest_per_facility_type,
    "claims_spend_by_state": claims_analytics.claims_spend_by_state,
    "facility_spend_index": claims_analytics.facility_spend_index,
    "claims_monthly_spend_trend": claims_analytics.claims_monthly_spend_trend,
    "claims_sentinel_rates": claims_analytics.claims_sentinel_rates,
    "top_facilities_by_rows": claims_analytics.top_facilities_by_rows,
    "approx_spend_quantiles": claims_analytics.approx_spend_quantiles,
    "facility_spend_outliers": claims_analytics.facility_spend_outliers,
    "facility_patient_reach": claims_analytics.facility_patient_reach,
    "approx_facility_patient_reach": claims_analytics.approx_facility_patient_reach,
    "period_parse_failures": claims_analytics.period_parse_failures,
    "facility_id_repairs": claims_analytics.facility_id_repairs,
    "facility_name_variants": claims_analytics.facility_name_variants,
    "claims_duplicate_lines": claims_analytics.claims_duplicate_lines,
    "claims_content_duplicates": claims_analytics.claims_content_duplicates,
    "claims_quarantine": claims_analytics.claims_quarantine,
    "profile_table": claims_analytics.profile_table,
    "approx_distinct_profile": claims_analytics.approx_distinct_profile,
    "claims_state_code_violations": claims_analytics.claims_state_code_violations,
    "hospital_spend_imputation": imputation.hospital_spend_imputation,
    "claims_quarantine_repair": repairs.claims_quarantine_repair,
    "spend_forecast": forecast.spend_forecast,
    "facility_shared_patients": network.facility_shared_patients,
    # patients
    "patient_entries_flat": patients_analytics.patient_entries_flat,
    "resource_counts_daily": patients_analytics.resource_counts_daily,
    "profile_bundles": patients_analytics.profile_bundles,
    "corrupt_file_report": patients_analytics.corrupt_file_report,
    "patient_gender_violations": patients_analytics.patient_gender_violations,
    "patient_quarantine": patients_analytics.patient_quarantine,
    "orphan_claim_patients": patients_analytics.orphan_claim_patients,
    "patient_claim_counts": patients_analytics.patient_claim_counts,
    "patient_versions_scd2": patients_analytics.patient_versions_scd2,
    "patient_record_linkage": patients_analytics.patient_record_linkage,
    "care_episodes": care.care_episodes,
    "patient_timeline": care.patient_timeline,
    "deidentified_claims": care.deidentified_claims,
    "record_directory": directory.record_directory,
    "readmission_rates": outcomes.readmission_rates,
    "cohort_spend": outcomes.cohort_spend,
    "claims_patient_as_of": outcomes.claims_patient_as_of,
    "patient_master_index": master_index.patient_master_index,
    "patient_erasure": erasure.patient_erasure,
    "silver_patients_changes": changes.silver_patients_changes,
    # trials
    "trial_latest_status": trials_analytics.trial_latest_status,
    "trial_status_transitions": trials_analytics.trial_status_transitions,
    "trial_start_cohorts": trials_analytics.trial_start_cohorts,
    "profile_studies": trials_analytics.profile_studies,
    "trial_start_date_failures": trials_analytics.trial_start_date_failures,
    "patient_duplicate_entries": patients_analytics.patient_duplicate_entries,
    "facility_resend_changes": claims_analytics.facility_resend_changes,
    # landing area and audit
    "landing_manifest": landing_audit.landing_manifest,
    "validate_sources": landing_audit.validate_sources,
    "source_volume_check": volumes.source_volume_check,
    "load_reconciliation": reconciliation.load_reconciliation,
    "ingestion_audit": landing_audit.ingestion_audit,
    "append_audit_log": landing_audit.append_audit_log,
    "late_file_report": landing_audit.late_file_report,
    "duplicate_deliveries": landing_audit.duplicate_deliveries,
    "landing_volume_daily": landing_audit.landing_volume_daily,
    # incremental and streaming
    "silver_claims_upsert": incremental.silver_claims_upsert,
    "silver_patients_upsert": incremental.silver_patients_upsert,
    "silver_trials_append": incremental.silver_trials_append,
    "incremental_ingest": intake.incremental_ingest,
    "arrival_hourly_counts": intake.arrival_hourly_counts,
    "claims_patient_match_stream": matching.claims_patient_match_stream,
    "claims_stream_upsert": upserts.claims_stream_upsert,
    "patients_stream_latest": upserts.patients_stream_latest,
    "trials_stream_latest": upserts.trials_stream_latest,
}
