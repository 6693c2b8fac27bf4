"""Batch jobs.

Each module contains DataFrame transformations and the ``(spark, data_dir)`` jobs that apply them
to the traffic tables. Jobs that write output take an optional ``out_dir``. The ``sql`` folder
defines the expected result of each exact job in plain DuckDB SQL.
"""
