"""Batch jobs. Functions taking ``(spark, data_dir)`` run a job on a directory of help desk tables."""
