"""Maintenance operations on a loaded warehouse: queries, checks, rebuilds and erasure.

Each module has a function that takes only a ``Warehouse``, and a job that first loads any missing
batches from an input directory.
"""
