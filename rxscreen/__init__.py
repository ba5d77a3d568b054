"""Spark jobs that screen drug prescribers for fraud risk.

``sources`` reads and writes tables, ``functions`` contains column expressions, ``operators``
contains DataFrame transformations and ``models`` contains fitted models. ``plans``,
``incremental`` and ``streaming`` compose them into batch, merge and streaming jobs.
"""

__version__ = "0.1.0"
