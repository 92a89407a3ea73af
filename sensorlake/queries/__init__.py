"""Predefined queries and jobs over a data folder, each a function of ``(spark, data_dir)``.

See :mod:`sensorlake.sources.dataset` for the input tables. Queries that write output accept
``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Most functions have a ``*_SQL`` constant with a reference implementation in plain DuckDB SQL, which
is not designed to scale. The tests compare the two results.
"""
