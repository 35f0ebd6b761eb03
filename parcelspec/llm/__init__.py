"""Prepare text corpora for language model training: filtering, deduplication, mixing and encoding.

Document operators read the `doc_id` and `text` columns and ignore all others, regardless of name.
Null text is treated as empty, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
