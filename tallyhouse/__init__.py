"""A PySpark order data warehouse with built-in audits.

``functions`` contains column expressions, ``operators`` contains generic DataFrame transformations,
and ``sources`` handles I/O. ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.1.0"
