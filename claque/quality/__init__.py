"""Data quality checks for exports, snapshots and reports."""
