"""Foot-traffic flows and place counts per census block group, on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and stores,
``plans`` batch jobs and reports, and ``streaming`` jobs that update tables incrementally as files arrive.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
