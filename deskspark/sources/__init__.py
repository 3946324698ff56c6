"""Readers and writers for raw exports, data lake layers, batched tables and the audit log."""
