"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write files also take an output directory. It defaults to a new directory under
``spark.checkpoint.dir``, which exists for the lifetime of the Spark application.
"""
