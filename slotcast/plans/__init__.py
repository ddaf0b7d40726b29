"""Batch jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write output also accept ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log its path.
"""
