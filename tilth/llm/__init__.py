"""Operators that turn a corpus into training data for language models.

A **document** is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null text is
treated as empty, text is never truncated, empty input produces an empty result, and output columns
replace input columns of the same name.

Nothing else in the library imports this package. Its task functions are pickled by value, so executors need only
the third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
