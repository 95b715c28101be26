"""Small NumPy kernels that run inside Spark tasks, on groups of bounded size.

Kernels are pickled by value, so executors need NumPy and PyArrow but not this package. To keep it
that way, a kernel may import only constants from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
