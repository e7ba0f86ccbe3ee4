"""Batch jobs.

Each job takes a SparkSession and ``inputs`` and returns a DataFrame. Jobs that write output also
take ``result_dir``, which defaults to an input-specific path in the shared directory.
"""
