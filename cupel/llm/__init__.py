"""Operators that turn a corpus of documents into training data for a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Each operator
selects only the columns it needs, so extra input columns never collide with its internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
