"""Splits, encodings and history features for training."""
