"""Catalog of the jobs by name, for the command line and for batch scheduling.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults, and
returns a DataFrame.
"""

from __future__ import annotations

from legajo.plans import (contract_checks, document_checks, employment, filing_cycle,
                          filing_package, filings, landed_manifests, manifest_runs, manifests,
                          outcomes, reconciliation, rejection_model, round_trip, rut_corrections,
                          worker_records)
from legajo.streaming import hires as stream_hires
from legajo.streaming import outcomes as stream_outcomes
from legajo.streaming import signatures as stream_signatures
from legajo.streaming import uploads as stream_uploads

JOBS = {
    "signed_risk_kits": manifests.signed_risk_kits,
    "signed_contracts": manifests.signed_contracts,
    "folder_settlements": manifests.folder_settlements,
    "folder_ppe_delivery": manifests.folder_ppe_delivery,
    "folder_guard_course": manifests.folder_guard_course,
    "folder_background_checks": manifests.folder_background_checks,
    "folder_identity_cards": manifests.folder_identity_cards,
    "folder_exit_letters": manifests.folder_exit_letters,
    "folder_ppe_training": manifests.folder_ppe_training,
    "folder_transfer_annexes": manifests.folder_transfer_annexes,
    "attendance_manifest": manifests.attendance_manifest,
    "payslip_manifest": manifests.payslip_manifest,
    "bank_transfer_manifest": manifests.bank_transfer_manifest,
    "multi_client_manifest": manifest_runs.multi_client_manifest,
    "monthly_manifest_backfill": manifest_runs.monthly_manifest_backfill,
    "manifest_timestamp_violations": document_checks.manifest_timestamp_violations,
    "missing_worker_documents": document_checks.missing_worker_documents,
    "requirement_coverage_by_site": document_checks.requirement_coverage_by_site,
    "unsigned_documents_backlog": document_checks.unsigned_documents_backlog,
    "site_alias_misses": document_checks.site_alias_misses,
    "approx_workers_per_client_month": document_checks.approx_workers_per_client_month,
    "approx_top_document_names": document_checks.approx_top_document_names,
    "pending_hires": filings.pending_hires,
    "pending_amendments": filings.pending_amendments,
    "pending_terminations": filings.pending_terminations,
    "filing_audit": filings.filing_audit,
    "preview_rows": filings.preview_rows,
    "filing_backlog_by_month": filings.filing_backlog_by_month,
    "records_export": filings.records_export,
    "hire_filing_round_trip": round_trip.hire_filing_round_trip,
    "filing_key": contract_checks.filing_key,
    "successful_keys": contract_checks.successful_keys,
    "exclude_filed": contract_checks.exclude_filed,
    "employee_enrich_join": contract_checks.employee_enrich_join,
    "hire_policy_columns": contract_checks.hire_policy_columns,
    "parse_date_lenient": contract_checks.parse_date_lenient_job,
    "dictionary_decode": contract_checks.dictionary_decode,
    "apply_mapping_rules": contract_checks.apply_mapping_rules,
    "undecoded_code_values": contract_checks.undecoded_code_values,
    "unmatched_contract_workers": contract_checks.unmatched_contract_workers,
    "worker_rut_crosswalk": contract_checks.worker_rut_crosswalk,
    "ambiguous_contract_dates": contract_checks.ambiguous_contract_dates,
    "duplicate_master_workers": contract_checks.duplicate_master_workers,
    "terminations_without_filed_hire": contract_checks.terminations_without_filed_hire,
    "record_hire_outcomes": outcomes.record_hire_outcomes,
    "record_amendment_outcomes": outcomes.record_amendment_outcomes,
    "record_termination_outcomes": outcomes.record_termination_outcomes,
    "record_client_outcomes": outcomes.record_client_outcomes,
    "ledger_scan": outcomes.ledger_scan,
    "outcome_batch_violations": outcomes.outcome_batch_violations,
    "client_outcome_violations": outcomes.client_outcome_violations,
    "ledger_latest_status": outcomes.ledger_latest_status,
    "repeated_successful_filings": outcomes.repeated_successful_filings,
    "error_detail_counts": outcomes.error_detail_counts,
    "approx_filing_delay_quantiles": outcomes.approx_filing_delay_quantiles,
    "filing_rejection_model": rejection_model.filing_rejection_model,
    "filing_outcome_reconciliation": reconciliation.filing_outcome_reconciliation,
    "client_upload_summary": reconciliation.client_upload_summary,
    "client_upload_latest_status": reconciliation.client_upload_latest_status,
    "daily_filing_cycle": filing_cycle.daily_filing_cycle,
    "filing_retry_candidates": outcomes.filing_retry_candidates,
    "landed_json_manifests": landed_manifests.landed_json_manifests,
    "late_document_manifest": landed_manifests.late_document_manifest,
    "manifest_upload_status": worker_records.manifest_upload_status,
    "worker_compliance_dossier": worker_records.worker_compliance_dossier,
    "worker_document_history": worker_records.worker_document_history,
    "employment_spans": employment.employment_spans,
    "enrolled_without_employment": employment.enrolled_without_employment,
    "documents_outside_employment": employment.documents_outside_employment,
    "worker_contract_terms": employment.worker_contract_terms,
    "misspelled_worker_ruts": rut_corrections.misspelled_worker_ruts,
    "hire_filing_package": filing_package.hire_filing_package,
    "upload_retry_plan": worker_records.upload_retry_plan,
    "manifest_changes": landed_manifests.manifest_changes,
    "stream_overdue_uploads": stream_uploads.stream_overdue_uploads,
    "stream_signature_manifest": stream_signatures.stream_signature_manifest,
    "stream_outcome_ledger_ingest": stream_outcomes.stream_outcome_ledger_ingest,
    "stream_client_outcome_ingest": stream_outcomes.stream_client_outcome_ingest,
    "stream_pending_hires": stream_hires.stream_pending_hires,
}
