"""Operators that turn a raw text corpus into training data.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Both are nullable, and
duplicate ids and rows are allowed. Reporting operators return one row per input row and read only
the columns they name, so extra columns cannot cause name collisions. Operators that filter or
rewrite documents preserve all input columns.

Text is processed in Arrow blocks of bounded size, so task memory usage depends on the longest
single text rather than on the size of the corpus or any group within it.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
