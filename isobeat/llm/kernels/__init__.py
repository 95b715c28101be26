"""NumPy and Arrow kernels that run inside Spark tasks on bounded-size batches.

Kernels are pickled by value, so executors do not need this package installed. For that to work, a
kernel must not import anything from the package except other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
