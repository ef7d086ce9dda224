"""Operators that turn a large text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that add columns overwrite
existing columns of the same name and preserve all others. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
