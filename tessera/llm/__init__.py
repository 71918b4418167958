"""Operations for preparing large text corpora.

Functions of this subpackage travel to the executors by value, so a job runs on
executors that have no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
