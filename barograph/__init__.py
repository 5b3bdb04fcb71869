"""Ingest, curate and analyse hourly weather forecasts on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task-side helpers by value, so the package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
