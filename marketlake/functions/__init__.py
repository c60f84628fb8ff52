"""Column expressions for text, numbers, times, JSON and delimited files.

The helpers take and return Spark SQL strings, so they can be nested and passed directly to
``selectExpr``, ``where`` or ``expr``. A wide projection then needs one JVM call instead of several
per operator. ``canonical`` is the exception: it contains the library's only Python UDFs.
"""
