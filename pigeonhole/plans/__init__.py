"""Batch jobs over the input tables.

Every job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write output
also take ``out_dir``. Rerunning with the same directory overwrites the output; if it is omitted, the
job writes to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB
reference queries that independently verify the results of the corresponding jobs.
"""
