"""Text corpus preprocessing for language model training.

Each operator is a function of DataFrames, and ``queries`` applies them to a data directory. Nothing
else in the library depends on this package.

Documents have an integer ``doc_id`` and a ``text``. Unless documented otherwise, an operator
processes full texts, treats null text as empty, returns one row per input row (even for duplicate
rows and duplicate or null IDs), and returns no rows for empty input. Other input columns may have
any name: they are ignored or passed through, and an output column overwrites an input column with
the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
