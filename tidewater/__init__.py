"""tidewater: lakehouse data work for a short-term rental warehouse, written as Spark jobs.

The package is organised by what the code touches:

- ``sources``: reading raw inputs, declared schemas, the shared storage root and catalog tables.
- ``functions``: column expressions (money parsing, surrogate keys, tokenisers) and row UDFs.
- ``operators``: reusable jobs such as quality checks, incremental loads, slowly changing
  dimensions, versioned tables and file layout.
- ``plans``: the warehouse models and analytics questions built from the above.
- ``streaming``: Structured Streaming jobs that keep tables current as files land.

Every job is a function that takes a ``SparkSession`` (and paths or DataFrames) and returns a
DataFrame. No table rows are collected to the driver; only results of bounded size are:
scalars and counts, schemas, run times, version logs and file lists, quantile edges and a
fixed-size sample for clustering.
"""

__version__ = "0.1.0"
