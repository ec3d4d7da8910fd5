"""Predefined queries over a data folder. Each is a function of ``(spark, data_dir)``.

Queries that write output use a new folder under ``spark.checkpoint.dir``; to choose the location,
call the underlying job in ``plans`` or ``streaming``. Where a query can be expressed in plain SQL, the
``<QUERY>_SQL`` constant next to it holds the DuckDB equivalent, and the tests check that the results match.
"""
