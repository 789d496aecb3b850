"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator reads `doc_id` and `text` and ignores all other columns,
regardless of their names. Null text is treated as empty, rows with a null id are skipped, texts are
never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
