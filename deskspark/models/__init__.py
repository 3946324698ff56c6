"""Classifiers trained on partitioned data, with their evaluation, tuning and registry."""
