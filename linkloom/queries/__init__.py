"""Predefined queries over a folder of input tables (see `linkloom.sources.tables`).

Each takes a SparkSession and the path of that folder, and returns a DataFrame. A query that runs a
job does so in a new working folder under `spark.checkpoint.dir`. Where the result can be expressed
in SQL, a constant next to the query holds the DuckDB reference SQL, and the tests compare the two.
"""
