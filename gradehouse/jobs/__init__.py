"""Batch jobs that write to a warehouse.

Every job takes ``(spark, source, target)``. If no target is given, the job does a dry run that
writes to a new directory under ``spark.checkpoint.dir``.
"""
