"""Operators that turn raw text, pages and embeddings into language-model training data.

Their task functions travel to the executors by value, so executors don't need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
