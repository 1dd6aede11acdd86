"""Operators that turn a raw text corpus into training data for language models.

Documents need the columns ``doc_id`` and ``text``. Each operator reads only the columns it
requires, so extra columns never affect it, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
