"""The library's jobs and reports, one package per subject area.

In each package, ``queries`` provides entry points that take ``(spark, data_dir)`` and run against a
directory of input tables. Those that write accept an ``output`` directory, which defaults to a new
one in the shared workspace. The other modules take DataFrames, so they work with any source.
``sql`` holds plain SQL reference implementations that the tests compare results against.
"""
