"""Text corpus preparation for language models: extraction, filtering, deduplication, scoring and encoding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they return the input
rows with added columns, overwriting any of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
