"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

A plan whose name ends in ``_job`` or ``_stream`` replays the stored feed through a full streaming job,
writes to a new directory under ``spark.checkpoint.dir``, and returns the job's output.

Where a plan can be expressed in SQL, the ``<NAME>_SQL`` constant next to it holds a straightforward
DuckDB reference query. The tests compare each plan's result with that of its reference query.
"""
