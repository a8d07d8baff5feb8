"""Entry points for running each job and report on a directory of input tables.

Each function takes a SparkSession and the input directory (see `coldcount.sources.tables`) and
returns a DataFrame. Queries that write data use a new directory under `spark.checkpoint.dir` and
return the written data, so the input is never modified.
"""
