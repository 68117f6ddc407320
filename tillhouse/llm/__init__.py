"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its code is pickled by value, so executors
need its third-party dependencies but do not need Tillhouse installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
