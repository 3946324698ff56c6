"""Ingestion of raw exports and change feeds into the bronze, offline and online layers."""
