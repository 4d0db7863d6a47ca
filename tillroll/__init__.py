"""tillroll: retail reporting and data preparation as Spark DataFrame jobs.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans the
whole query (filters and column pruning reach the Parquet scan, aggregates run
partially before the shuffle).  Each job also has a ``run_*`` companion that
takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns the result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
