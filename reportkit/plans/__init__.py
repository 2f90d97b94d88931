"""Complete jobs over the reporting tables.

Each module holds DataFrame-level jobs (taking and returning DataFrames) and,
for each, a ``run_*`` entry point taking ``(spark, data_dir)`` that reads the
input tables from ``data_dir`` and runs the job over them whole.
"""
