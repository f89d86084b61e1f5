"""Emberline: time-bounded sequence detection over rack telemetry, in batch and streaming."""

import sys

from pyspark import cloudpickle

from emberline.monitor import Rules
from emberline.operators.patterns import Pattern, match_pattern
from emberline.operators.timeline import Timeline

__all__ = ["Pattern", "Rules", "Timeline", "match_pattern"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
