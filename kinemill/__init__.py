"""Posture and movement-degradation analytics for wearable motion sensors, on Spark."""

import sys

from pyspark import cloudpickle

from kinemill.settings import Settings, WindowShape

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings", "WindowShape"]
