"""Composed jobs: each reads the named tables under a folder, runs a plan of
operators and returns a DataFrame.  The ``(spark, root)`` functions here are
the library's entry points for batch runs."""
