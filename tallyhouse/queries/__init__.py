"""Built-in queries: functions that take a SparkSession and an input directory and return a DataFrame.

The input directory is never modified. A query that runs a job uses a new back office under
``spark.checkpoint.dir`` and returns the job's persisted output. Queries that can be expressed in
SQL have a DuckDB reference query alongside them, and the tests compare the two results.
"""
