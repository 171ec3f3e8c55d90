"""Whole jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed
Parquet tables and returns the job's result as a DataFrame.  Jobs that
store results take the target folder as an argument or use the session's
checkpoint folder (``spark.checkpoint.dir``).
"""
