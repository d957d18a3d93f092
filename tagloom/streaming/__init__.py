"""Streaming jobs, called like the batch jobs as ``job(spark, source, target)``.

By default a job processes all available input, stops, and returns its output. With ``follow=True``
it runs continuously. In both modes it checkpoints under ``target``, so the next run with the same
target resumes where the previous one stopped.

The ``sql`` directory specifies each job's expected final output in plain DuckDB SQL.
"""
