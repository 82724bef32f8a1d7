"""Multi-touch marketing attribution on Spark: journeys, credit and channel reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few Python helpers that run on executors are serialised with their tasks.
# The package then only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
