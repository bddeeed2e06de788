"""The warehouse's batch jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
