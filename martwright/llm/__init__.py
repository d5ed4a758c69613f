"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Each operator reads only the columns listed in its docstring, so extra input columns never collide with
its internal ones. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
