"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and never modify their
inputs. Queries expressible in plain SQL have a DuckDB equivalent in a `.sql` file of the same name.
"""
