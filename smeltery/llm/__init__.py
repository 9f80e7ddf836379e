"""Operators that prepare a text corpus for training a language model.

They take *documents*: rows with an integer ``doc_id``, a ``text`` and, where relevant, a
``source``. All columns are nullable, and null text is treated as empty. Extra columns may have any
name: operators that report on documents ignore them, and operators that return documents pass them
through unchanged. Empty input produces empty output.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
