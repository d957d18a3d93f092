"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
