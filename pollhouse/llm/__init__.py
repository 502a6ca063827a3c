"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from pollhouse import errors

# Pickle task code by value so that executors do not need this package installed.
# Classes are serialized with all their methods, so those methods must not use other parts of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
