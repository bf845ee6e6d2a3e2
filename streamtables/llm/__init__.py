"""Prepare a text corpus for training language models: extract, filter, deduplicate and pack it."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
