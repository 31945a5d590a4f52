"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator accepts full documents of any length and
returns no rows for empty input. Extra columns are ignored, or passed through by operators that return their input
rows. Output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
