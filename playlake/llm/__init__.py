"""Text corpus preparation for LLM training: scoring, cleaning, searching and mixing.

Operators take DataFrames with a `text` column; those that compare documents also need an integer
`doc_id`. Spark handles partitioning and shuffles, while NumPy and Arrow do the per-task compute.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
