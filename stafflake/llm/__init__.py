"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Null text is
treated as empty, text is never truncated, empty input produces empty output, and columns that an
operator does not reference have no effect, regardless of their names.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
