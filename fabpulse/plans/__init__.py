"""Predefined jobs that read a data directory. Each is a function of ``(spark, data_dir)``.

Jobs never write to the data directory. Those that need outputs or checkpoints create a new
directory under ``spark.checkpoint.dir`` and return the results read back from it.

Where a job's result can be specified exactly, the accompanying ``<JOB>_SQL`` constant holds an
equivalent DuckDB reference query, not optimized for scale. Tests check each job against its query.
"""
