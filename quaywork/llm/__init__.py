"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, ignores all
other columns and returns one result per input row. Null and duplicate ids are passed through, and
null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
