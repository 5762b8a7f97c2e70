"""Loading, export and analysis of device-erasure reports on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
