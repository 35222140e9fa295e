"""Operators that prepare a text corpus for language-model training.

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` if they compare or label
documents. Unless documented otherwise, they return one row per input row, pass other columns
through, and overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
