"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. See ``documents`` for the dirty-data handling
rules shared by all its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
