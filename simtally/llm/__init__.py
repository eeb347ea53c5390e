"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator takes a
DataFrame of documents with an integer ``doc_id`` that identifies one text, and an arbitrary
``text``. Null text is treated as empty, and empty input produces empty output. Rows with a null id
pass through row-wise operators but are dropped by cross-row operators: the language model, the
three deduplication operators and the archive writer. A *word* is a maximal run of characters other
than ASCII whitespace (space and U+0009 to U+000D).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
