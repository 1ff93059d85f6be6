"""Predefined queries, each taking a Spark session and a directory of input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To write results to
a custom location, call the jobs in ``slotcast.plans`` and ``slotcast.streaming``.
The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
