"""End-to-end jobs.  Each takes a ``SparkSession`` and the folder holding the
named Parquet tables and returns the job's result as a DataFrame."""
