"""Company registry analytics on Apache Spark: ingest raw archives and build indicators, reports and live tables."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
