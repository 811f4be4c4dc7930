"""Data quality checks on the raw tables: rules, profiling, reconciliation and audit samples."""
