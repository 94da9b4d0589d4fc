"""Executor-side steps of the corpus operators, which process Arrow batches.

This package is pickled by value and shipped with each job, so executors do not need the library
installed. It must therefore not import anything from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
