"""Row-level validation, the cleaned and quarantine tables, and data quality reports."""
