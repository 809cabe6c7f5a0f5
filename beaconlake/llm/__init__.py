"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators treat null
text as empty, process texts in full, and return an empty result for empty input. Each operator
documents how it handles missing ids, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
