"""End-to-end batch jobs that read the input tables and return a result.

Each job takes a SparkSession and a source (see :mod:`shoptrail.sources.tables`). Jobs that write
data also take an ``output`` path, which defaults to a new directory under
``spark.checkpoint.dir``, and return the result read back from that path.

Each module has a companion ``_sql`` module with equivalent DuckDB reference queries, which are
not designed to scale. The tests compare job results against these queries.
"""
