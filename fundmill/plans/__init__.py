"""Named queries. Each takes a SparkSession and a directory of input tables.

Queries that write output accept an ``output_dir``. If it is omitted, they write to scratch space,
which lasts for the lifetime of the application.
"""
