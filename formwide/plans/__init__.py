"""Predefined jobs, grouped by topic.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is the folder of a
study's Parquet tables, or a :class:`formwide.Study`. Jobs that write data accept an ``output`` folder,
which defaults to a new folder under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job is its reference query in plain DuckDB SQL; the tests compare their results.
"""
