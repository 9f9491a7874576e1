"""A bronze/silver/gold warehouse of Brazilian equities and trade ledgers, built on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize this package's code with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
