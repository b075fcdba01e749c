"""Entry points that run each job and report against a data directory.

Each function takes `(spark, data_dir)` and returns a DataFrame. The data directory is read-only:
output tables go to scratch space and last until the application exits. Each `*_sql` module holds
DuckDB reference SQL for the matching query module; the tests compare their results.
"""
