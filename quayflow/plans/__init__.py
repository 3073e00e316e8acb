"""Batch jobs and their transformations.

Every job is a function ``(spark, source)`` that returns a DataFrame. Jobs that write tables take
a third argument, ``namespace``. See ``Inputs`` and ``Namespace`` for the accepted values.
"""
