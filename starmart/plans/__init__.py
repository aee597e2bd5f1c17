"""Batch jobs for the electricity warehouse.

A job is a function of ``(spark, data_dir)`` that reads Parquet tables from ``data_dir`` and returns
a DataFrame. Jobs that write tables also take a warehouse ``location``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
