"""Operators that prepare text corpora for training language models.

Every operator takes a table of documents (``doc_id``, ``text`` and, where it says so,
``lang`` and ``source``) and returns a new table. Columns beyond those are ignored unless
an operator says that it passes them on.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in tasks are sent whole, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
