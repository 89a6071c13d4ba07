"""Predefined queries over a data directory.

Each query takes `(spark, data_dir)`, reads the tables described in `strayhit.sources.datasets`
and returns a DataFrame. Queries that write tables do so in a new directory under
`spark.checkpoint.dir`, then read them back and return the result.
"""
