"""Batch jobs: read the input tables, apply the operators and return the result.

Every job takes ``(spark, data_dir)``. Jobs that write tables also take ``out_dir``, which defaults
to a new directory in the cluster's shared workspace. The ``*_sql.py`` file next to a job module
contains the DuckDB reference queries that the tests compare the job results against.
"""
