"""Predefined reports and job dry runs over the tables in a folder.

Every public function takes ``(spark, folder)`` and returns a DataFrame. Those that write tables
use a scratch warehouse in the cluster's shared folder and do not modify their input.

Queries that can be expressed in SQL are paired with a DuckDB reference query. Spark never runs
that SQL: it is an independent implementation of the same rules, and the tests compare the results.
"""
