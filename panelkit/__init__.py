"""panelkit: panel-data analytics on Spark.

Panel data is one number per entity (a country, a customer), indicator and
year, collected in immutable runs.  The library turns landed API records into a
run-versioned star schema, gates each run on data-quality rules, builds long
and wide marts, and answers time-series, snapshot, coverage, search, trend,
comparison and correlation questions for every series at once.

Every operator is a function from DataFrames to DataFrames built from native
Spark expressions, so Catalyst can push filters to the scan, prune columns and
keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
