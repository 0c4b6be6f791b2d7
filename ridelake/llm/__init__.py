"""Operators that turn a large corpus of documents into training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value and shipped
with the tasks, so executors need only the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
