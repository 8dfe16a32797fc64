"""Customer purchase and review analytics on Spark.

The package turns purchase lines and vendor movie reviews into per-customer
metrics (amount spent, reviews written, positive reviews) and the reports,
loads and publications around them.  Everything is expressed with Spark
DataFrames so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  -- column expressions (tokens, stop words, keys, amounts, CSV fields)
* ``operators``  -- DataFrame -> DataFrame building blocks (aggregates, ranking, records)
* ``sources``    -- reading and writing files, catalog tables and JDBC databases
* ``plans``      -- whole jobs taking ``(spark, data_dir)`` and returning a DataFrame
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
