"""airledger: air-quality monitoring analytics on Apache Spark.

The package turns logged API responses and landed extracts of stations,
sensors and readings into a cleaned reading set, a daily star schema and the
figures and datasets behind a pollution dashboard. Every operator is a
function from DataFrames to a DataFrame; the jobs in ``airledger.plans.jobs``
read a folder of Parquet tables and wire the operators together.
"""

__version__ = "0.1.0"
