"""End-to-end jobs. Each ``*_job(spark, tables_dir)`` function reads the tables
it needs from ``tables_dir`` and returns its result as a DataFrame."""
