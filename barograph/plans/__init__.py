"""Jobs and reports, grouped by domain.

Each has two functions. The core function takes DataFrames or a `ForecastStore` and implements the
logic. The entry point takes `(spark, data_dir)` and runs it on a dataset; jobs that write output
use a scratch store and read their result back from it.
"""
