"""The named jobs.  Each is a function of ``(spark, data_dir)`` returning a DataFrame."""
