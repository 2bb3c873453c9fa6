"""Taxi demand by census tract, computed with Apache Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame algorithms and ``sources``
all storage I/O. ``plans`` and ``streaming`` compose them into jobs and reports; each has
``queries`` modules that run them on a directory of input tables.
"""

__version__ = "0.1.0"
