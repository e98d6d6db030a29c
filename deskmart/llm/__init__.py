"""Text preprocessing for language model training: cleaning, deduplication, labelling, mixing and encoding.

Operators take and return DataFrames; `queries` applies each operator to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
