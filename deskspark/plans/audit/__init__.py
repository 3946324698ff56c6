"""Reports on the audit log of maintenance runs."""
