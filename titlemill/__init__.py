"""Clean, store, test and report on a catalogue of films and series with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
