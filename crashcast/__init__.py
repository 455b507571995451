"""crashcast: binary severity classification of road-accident records on Spark.

The library takes raw accident tables (Parquet or CSV exports) through cleaning,
profiling, class rebalancing with reproducible key-hash sampling, feature
derivation, model training and tuning, to held-out metrics returned as
DataFrames.  Every step is a DataFrame-to-DataFrame function; only counts and
fitted model parameters ever reach the Spark driver.
"""

__version__ = "0.1.0"
