"""Transformations that turn raw documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
