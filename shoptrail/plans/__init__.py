"""Batch jobs.

Each job is a function of ``(spark, source)`` that returns a DataFrame; ``source`` identifies the input tables
(see :mod:`shoptrail.sources.tables`). Jobs that write tables also take an ``output`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
