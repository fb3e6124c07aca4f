"""Operators that prepare text corpora for training language models.

Their Python functions travel to the workers with the tasks, so the package need
not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
