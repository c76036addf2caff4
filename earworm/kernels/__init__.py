"""The numpy arithmetic that tasks run on one bounded tile of a matrix.

These functions travel with the tasks that call them, so executors need numpy and pyarrow but no
installation of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
