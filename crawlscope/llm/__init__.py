"""Operators that turn raw document collections into training data.

Most functions that run inside Python workers are shipped by value. Encoders and
models that a worker keeps from task to task are not, so on a cluster executors
need this package on their import path, for instance by `--py-files`.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
