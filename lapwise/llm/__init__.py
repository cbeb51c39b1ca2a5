"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data directory.
Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns overwrite
input columns of the same name and pass all others through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
