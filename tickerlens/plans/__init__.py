"""Jobs and reports.  Each has a DataFrame-level function and a ``run_*`` entry
point that reads the landed tables from a folder: ``run_x(spark, tables_dir, ...)``.
"""
