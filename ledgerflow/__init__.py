"""ledgerflow: configuration-driven sales ETL, data quality and analytics on Spark.

Every operator is a function from DataFrames to a DataFrame built from native
Spark expressions, so Catalyst can push filters into scans, prune columns and
fuse the work into whole-stage generated code. Only sinks, stream runners and
the spec runner start Spark actions.
"""

__version__ = "0.1.0"
