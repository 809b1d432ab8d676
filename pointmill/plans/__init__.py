"""Batch jobs. Each takes `(spark, data_dir, settings)`, writes its output and returns a report."""
