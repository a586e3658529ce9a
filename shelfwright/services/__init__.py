"""Remote service and storage clients that run on the executors.

These modules do not depend on the rest of the library and are pickled by value with the tasks that
use them, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
