"""Prebuilt jobs for a telecom company's contract tables. Each job is a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables described in :mod:`cellframe.jobs.warehouse`. These inputs are read-only:
a job that writes data gets its own namespace and its own directory under ``spark.checkpoint.dir``.

Each job module has a matching ``_sql`` module with DuckDB reference queries. The tests compare each job's output
with the result of the query of the same name.
"""
