"""Batch jobs. Each is called as ``job(spark, source)`` and returns its result as a DataFrame.

``source`` is a table directory or an :class:`~tagloom.sources.inputs.Inputs`. Jobs that publish
tables also take a ``target`` directory and return the data written there; the default target is a
new directory under ``spark.checkpoint.dir``. All other settings are keyword arguments.

The ``sql`` directory contains reference DuckDB SQL for every job with an exact result.
"""
