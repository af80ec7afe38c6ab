"""Audience analytics for digital publishers, on PySpark.

Aggregates eight reader feeds into one feature row per account, then derives behavioural personas
and propensity scores. See the README for the package layout.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
