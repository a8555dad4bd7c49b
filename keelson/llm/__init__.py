"""Operators that clean, de-duplicate, mix and tokenise text corpora at scale.

Functions that run in Python on the executors are sent there whole, so that a cluster needs no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
