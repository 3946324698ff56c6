"""Anomaly alerts and drift metrics."""
