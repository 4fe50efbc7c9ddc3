"""Prepare text corpora for language model training.

Each module implements one operator on a documents table. Operators read ``doc_id`` and ``text``, plus ``lang`` or
``source`` where documented. Other columns never affect the result, regardless of their names: reports omit them
and filters pass them through unchanged. ``queries`` applies each operator to a stored corpus, and ``kernels``
contains the NumPy and Arrow routines that run inside tasks. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
