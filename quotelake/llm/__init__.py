"""Operators that turn crawled texts, pages and dialogues into training data.

This package is optional: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
