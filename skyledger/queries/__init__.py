"""Job entry points. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

The directory holds the input tables as `<name>.parquet` and is never modified: jobs write any output
to a new directory under `spark.checkpoint.dir`. Dates are passed as keyword arguments.
"""
