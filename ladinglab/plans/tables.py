"""Warehouse table names shared across jobs."""

RAW = "raw_shipments"
CSV_REJECTS = "csv_rejects"
FACTS = "shipment_facts"
KEY_VIOLATIONS = "key_violations"
QUALITY_REPORT = "quality_report"
REVISION_REJECTS = "revision_rejects"
KPI_SUMMARY = "kpi_summary"
