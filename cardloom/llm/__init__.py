"""Operators that turn raw documents into training data for language models.

They expect ``doc_id`` (an integer) and ``text``, and select input columns explicitly, so extra
columns never cause name collisions. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
