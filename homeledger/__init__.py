"""homeledger: a Spark-native analytics engine for property listings and economic indicators.

The package turns raw listing files, landed indicator API responses and a JSON message topic into
bronze Parquet tables, typed staging tables, five marts, dashboard result sets and data-quality
reports.  Every step is expressed with DataFrame operations so Spark plans, partitions and
shuffles the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
