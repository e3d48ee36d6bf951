"""DuckDB reference queries for the jobs in :mod:`cellframe.jobs.estimates` that have an exact expected result."""

APPROX_VALUE_SIZES = """
    SELECT family, qualifier, count(*) AS cells, max(strlen(value)) AS max_bytes,
           quantile_disc(strlen(value), 0.5) AS p50_bytes, quantile_disc(strlen(value), 0.9) AS p90_bytes,
           quantile_disc(strlen(value), 0.99) AS p99_bytes
    FROM stored_cells GROUP BY family, qualifier
"""
