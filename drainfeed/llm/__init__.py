"""Prepare a text corpus for training: filtering, deduplication, scanning, mixing and packing.

Each operator is a DataFrame transformation in its own module. `queries` applies them to the corpus tables,
and `stages` chains them from raw documents to training sequences.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
