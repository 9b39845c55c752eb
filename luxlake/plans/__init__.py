"""End-to-end jobs.  Each takes ``(spark, data_dir)``, reads the stored tables in
``data_dir`` with declared schemas and returns its result as a DataFrame.
Jobs that store tables write them under :func:`luxlake.session.table_path`."""
