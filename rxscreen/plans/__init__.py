"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
