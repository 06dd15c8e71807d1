"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that also write tables take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
